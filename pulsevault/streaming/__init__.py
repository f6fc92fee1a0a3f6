"""Structured Streaming jobs: file loads and incremental payment models.

Each job reads arriving files with Spark's file source, whose checkpoint
records which files were taken, and merges every micro-batch into versioned
tables inside ``foreachBatch``. A batch's writes are keyed by its batch id,
so a batch replayed after a failure or restart commits nothing twice.
"""
