"""Structured Streaming jobs.

Every job reads a landing folder with Spark's file stream source, whose
checkpoint records which files were processed, and writes with
``foreachBatch``.  Each micro-batch writes only under its own batch id and
reads only what earlier batches wrote, so a batch that runs again after a
stop and restart replaces its own output and never counts anything twice.
"""
