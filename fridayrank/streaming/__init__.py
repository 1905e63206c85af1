"""Incremental views of downloads, labels and predictions, maintained by Structured Streaming.

Revisions can arrive months late and must still be applied, so no watermark could safely evict
rows from Spark's state store. State is stored in tables instead. Each micro-batch is reduced and
merged in a way that is insensitive to order and duplicates, which also makes it idempotent.
"""
