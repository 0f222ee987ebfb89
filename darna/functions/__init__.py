"""Column expressions shared by the operators: numbers, text and page markup."""
