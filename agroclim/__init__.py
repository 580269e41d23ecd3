"""agroclim: weather-station and crop-yield data work on Spark.

The library reads delivered station and yield files (or their line tables),
cleans them, loads them idempotently into Parquet tables, keeps a yearly
weather summary current and answers the paged observation and summary
requests of a small web API -- all as distributed DataFrame jobs.

Layout:

* ``functions`` -- Column -> Column building blocks (parsing, calendar, request arguments).
* ``sources``   -- reading line tables, raw files, JDBC, and the snapshot table store.
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, diffs, ids, upserts, windows, pages).
* ``plans``     -- whole jobs and reports over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the ingest and summary jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
