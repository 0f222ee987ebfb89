"""darna: property-listings analytics on Spark.

The package turns stored listing pages and landed raw listing batches into a
clean listing snapshot, a star-schema warehouse, market reports, statistical
profiles and price models.  Every operator takes and returns DataFrames; I/O
sits at the edges (``darna.sources``) and whole jobs that read a folder of
tables live in ``darna.plans``.
"""

__all__ = ["schema", "session"]
