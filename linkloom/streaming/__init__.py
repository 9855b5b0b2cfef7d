"""Streaming jobs that incrementally update tables as files arrive in an inbox directory.

Arbitrarily late rows are accepted, so a watermark could never evict any state. State is therefore
stored in Parquet tables alongside the results rather than in executor memory.
"""
