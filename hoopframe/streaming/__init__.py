"""Structured Streaming jobs that maintain tables incrementally.

Each job appends one partition per batch to a plain Parquet table and never rewrites earlier partitions.
It stores its checkpoint alongside them in the ``output`` folder and resumes from it on restart. By default it
processes all available data and stops; with ``interval`` it keeps running. No job sets a watermark,
because late-arriving rows must never be dropped.
"""
