"""Jobs that load and maintain the warehouse's stored tables.

Each job takes `(spark, data_dir)` and returns its stored table. `data_dir` holds the raw inputs or an upstream layer.
Pass `output_dir` to persist the table and let the next run resume from it. Otherwise, the table is kept in shared
scratch storage until the application ends.
"""
