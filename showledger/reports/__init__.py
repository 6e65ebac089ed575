"""The report suite.

Each report consists of a DataFrame transformation that accepts any subset of its inputs (e.g. one week or one anchor)
and a `(spark, data_dir)` job that runs it on the full warehouse. Jobs that publish sheets also take `output_dir`.
"""
