"""Structured Streaming jobs that incrementally update tables as files land.

The jobs accept arbitrarily late data, so there is no watermark after which state could be evicted. The state store
therefore holds only fixed-size state per key; state that grows over time is kept in partitioned tables. Each
micro-batch is written to the partitions it affects, and the results are recomputed from those partitions with the same
operators that the batch jobs use. Writes are idempotent, so replaying a batch after a restart neither loses nor
duplicates data.
"""
