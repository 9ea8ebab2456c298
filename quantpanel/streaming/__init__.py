"""Structured Streaming jobs that keep keyed tables current as rows arrive.

Per-key state lives in the query checkpoint (RocksDB state store), so a
restart resumes without loss or duplicates.  Each micro-batch emits only the
keys whose state changed (``update`` mode) and merges them into a Parquet
table partitioned by month (price bars) or by a hash bucket of the key
(headlines); rejected inputs go to a separate append-only file sink with its
own checkpoint.
"""
