"""Whole jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
stored tables (one Parquet table per name).  Jobs that must persist their
result write under a fresh folder in the cluster's shared folder and return
the rows read back.  Where a job's result can be stated in SQL, the SQL sits
beside it as a ``*_SQL`` constant over views named like the tables.
"""
