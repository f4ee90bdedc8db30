"""Structured Streaming jobs that update tables incrementally as postings arrive.

Postings can arrive months late and must still be counted by event time, so no job sets a
watermark. State is instead stored on disk, in RocksDB or in tables, and is never evicted.
"""
