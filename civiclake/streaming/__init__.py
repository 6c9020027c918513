"""Structured Streaming jobs: incremental bronze, monthly counts and silver upkeep.

Every job reads arriving Parquet files with a checkpoint, and writes each micro-batch with
``foreachBatch`` into a folder named after the batch id. A batch that is replayed after a
failure overwrites its own folder, so every row lands exactly once.
"""
