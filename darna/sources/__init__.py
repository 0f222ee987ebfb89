"""Readers and writers: tables, landed batches, CSV, JSON reports, model state."""
