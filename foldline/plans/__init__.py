"""Jobs: operators bound to the domain tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Where the result
can be stated in SQL, a reference query for DuckDB sits beside the job as a
constant named ``<JOB>_SQL``; the tests compare both.
"""
