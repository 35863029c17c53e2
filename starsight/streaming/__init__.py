"""Incremental versions of the loads and aggregates, as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder and writes its results as
Parquet next to it, so stopping and restarting resumes where it stopped: the
file source remembers which files it has read, stateful aggregations keep their
state in the checkpoint, and each micro-batch writes idempotently (replaying a
batch writes the same rows again). No watermark is set on the aggregates: a line
that arrives long after later periods still updates its own period.
"""
