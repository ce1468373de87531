"""Batch question answering using this package's analyses, and test runs against an assistant."""
