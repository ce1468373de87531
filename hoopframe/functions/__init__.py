"""Column expression builders that take column names or SQL strings, plus a few executor-side array kernels."""
