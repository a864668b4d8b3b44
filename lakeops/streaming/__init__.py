"""Structured Streaming jobs.

Every job reads new Parquet files from a folder with a declared schema, keeps its
progress (and any operator state) in a checkpoint folder and commits each
micro-batch exactly once, so it can be stopped and restarted at any point.
``trigger`` defaults to ``availableNow`` (process what is there, then stop); pass
``{"processingTime": "1 minute"}`` for a continuously running job.
"""
