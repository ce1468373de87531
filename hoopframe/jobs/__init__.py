"""Batch jobs that write named tables to the ``output`` directory without modifying its other contents."""
