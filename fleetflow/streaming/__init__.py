"""Structured Streaming forms of staging and loading over the raw layer.

Raw files are read as a file stream; each micro-batch is handled with
``foreachBatch`` by the same DataFrame steps as the batch jobs.  Progress
lives in the stream's checkpoint, and every batch handler is safe to run
again for the same batch after a failure.
"""
