"""Structured Streaming jobs for the load pipeline. Each resumes from its checkpoint without data loss or duplicates.

Batches can arrive years out of order and none may be dropped, so no job uses a watermark. Unbounded state is
therefore kept on disk, either in Parquet tables or as hashes in RocksDB.
"""
