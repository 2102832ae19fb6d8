"""Drug-safety signal detection over quarterly adverse-event report extracts, on Spark.

The package is organised as the data flows:

* ``sources``   -- archive members, raw report lines, deletion lists, era layouts;
* ``functions`` -- column expressions (quarters, name cleaning, statistics, embeddings);
* ``operators`` -- DataFrame-to-DataFrame steps (case merge, name mapping, signals, profiles, search);
* ``sinks``     -- idempotent Parquet writers for staging, quarantine and published tables;
* ``plans``     -- end-to-end jobs that read a folder of tables and return a DataFrame;
* ``streaming`` -- the incremental ingest of newly landed archives.

Every operator is lazy; only sinks and jobs run actions.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
