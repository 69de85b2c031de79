"""Structured Streaming jobs that incrementally update tables as files and records arrive.

Each job processes all available data and stops; the next run resumes from its checkpoint. Tables
track committed batches, so replaying a batch after a failure is idempotent. Watermarks are not
used because feeds can arrive months late and late records must not be dropped.
"""
