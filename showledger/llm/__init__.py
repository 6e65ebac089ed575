"""Prepare a text corpus for language model training: classify, deduplicate, decontaminate, tokenize and search.

Every document operator takes a DataFrame with an integer `doc_id` and a string `text`, and follows this contract:

- It returns one row per input row, with all input columns. Output columns overwrite input columns of the same name.
- Null text is treated as empty. Texts are processed whole, so a task needs several times the longest one's size in memory.
- Rows with the same id and text get the same result. Where order matters, null ids sort last.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
