"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state from
Spark's state store. The jobs keep state in versioned tables instead, partitioned by auction or date:
a micro-batch reads and rewrites only the affected partitions, so closed auctions add no cost. Batch
processing is idempotent, which gives exactly-once results when restarting from the checkpoint.
"""
