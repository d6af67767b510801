"""Structured Streaming versions of the recurring jobs.

Each stream keeps its source progress in a checkpoint folder and writes
through ``foreachBatch`` into tables keyed so that a replayed micro-batch
rewrites exactly what it wrote before; the result after any number of
restarts equals the batch job over the same rows."""
