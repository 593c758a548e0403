"""tidewater: an incremental dimensional warehouse on Spark.

It stages operational extracts one cutoff window at a time, keeps a star schema
(nine dimensions, six facts) current with stable surrogate keys, migrates schemas
with backfills, checks every batch, and rolls back to an earlier batch.  Every
step is a DataFrame plan; storage is immutable Parquet published through ledgers.
"""

__version__ = "0.1.0"
