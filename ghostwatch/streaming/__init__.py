"""Structured Streaming versions of the collectors and live reports.

The streams reuse the batch operators inside ``foreachBatch`` or as
streaming aggregations. State that must survive restarts lives in the
stream checkpoint and in per-batch folders written in overwrite mode, so a
replayed micro-batch rewrites its own folder instead of adding twice.
"""
