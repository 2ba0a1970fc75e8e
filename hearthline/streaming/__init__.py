"""Streaming jobs that update tables incrementally and resume from checkpoints.

Revisions arrive months late and must not be dropped, so a watermark could never evict state.
State is kept in partitioned tables instead, and each batch reads only the affected partitions.
"""
