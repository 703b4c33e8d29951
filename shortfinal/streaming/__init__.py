"""Structured Streaming jobs that update stored tables incrementally.

Polls arrive minutes to days late and must not be dropped, so a watermark could never evict
anything from Spark's state store. State is kept in the stored tables instead. Each micro-batch is
aggregated, merged with the day partitions it can affect, and committed together with its batch ID.
This also lets a batch use the time-sliced operators, avoiding the skew of a stateful operator,
which would put all rows of the largest track in one task.
"""
