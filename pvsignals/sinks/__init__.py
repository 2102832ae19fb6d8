"""Idempotent Parquet writers: staging snapshots, the dead-letter table, published tables,
the drug map and lineage rows."""
