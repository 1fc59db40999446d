"""Incremental jobs: each micro-batch rewrites only the partitions it touches,
keyed so that re-running a batch after a failure leaves the same table."""
