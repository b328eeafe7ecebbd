"""Structured Streaming versions of the load and parse jobs.

Each stream reads a landing folder with an explicit schema and applies every
micro-batch with `foreachBatch` through an idempotent write (a partition
overwrite or an anti-joined append), so a micro-batch replayed after a
restart from the checkpoint changes nothing.
"""
