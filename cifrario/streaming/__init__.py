"""Streaming jobs that update tables incrementally as input files arrive.

Sources can send revisions and late data with unbounded delay, so no watermark is used to drop rows.
Each stream checkpoints its progress in the store, and batch writes are idempotent. A stream that is
stopped at any point and restarted therefore produces the same table.
"""
