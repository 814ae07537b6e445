"""Ready-made queries over a folder of tables: ``fn(spark, tables_dir) -> DataFrame``.

Each module also holds reference SQL (DuckDB dialect, tables registered as views
under their names) for the queries whose result SQL can state exactly.
"""
