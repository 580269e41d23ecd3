"""Whole jobs and reports over a folder of tables (``<folder>/<table>.parquet``).

Every job takes the Spark session and the folder; jobs that write also take
the root of the snapshot table store they maintain.
"""
