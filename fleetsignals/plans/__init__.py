"""Job entry points. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write tables or checkpoints take a ``work_dir``. If omitted, they use a new directory under
``spark.checkpoint.dir``; if given, a rerun resumes or refreshes the previous run. Streaming jobs take a ``mode``: by
default they replay their input table and stop, and with ``Follow`` they continuously process newly appended rows.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the results that SQL can express.
"""
