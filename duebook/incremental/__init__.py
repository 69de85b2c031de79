"""Incrementally update stored tables from a new batch.

Every update is idempotent for a given batch, and a failed update leaves the previous table
readable. Batches whose measured size is small enough are broadcast, so the stored rows are
scanned but not shuffled.
"""
