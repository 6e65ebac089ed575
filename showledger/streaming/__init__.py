"""Tables updated by Structured Streaming as files land in an inbox.

An order can change weeks after it was created, so late data is never dropped. Where the state is the result itself,
it is kept in a stored table and each micro-batch is merged exactly once. Status changes and show attribution use
Spark's state store. Watermarks only determine which rows are reported as late and when a business day closes.
"""
