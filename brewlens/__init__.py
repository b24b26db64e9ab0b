"""brewlens: review analytics and recommendations for a beer-review site, on Spark.

The package is organised by layer:

* ``sources``   -- typed readers and writers: Parquet tables, CSV review files,
  JDBC, JSON Lines and CSV exports, and atomic table publication.
* ``functions`` -- column expressions: exact means and half-even rounding,
  image URLs, UTC timestamp text, text keys and JSON payload checks.
* ``operators`` -- DataFrame -> DataFrame building blocks: per-beer statistics,
  skew-safe row numbering and paging, substring search, stored-list
  reshaping, seeded refill, the ALS model, validation and table changes.
* ``plans``     -- the jobs a data team runs, each a function of
  ``(spark, root)`` reading the tables under ``root``.
* ``streaming`` -- the write feeds applied continuously with Structured
  Streaming and exactly-once sinks.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
