"""Structured Streaming versions of the warehouse jobs.

Every stream keeps its progress (and any aggregation state) in a checkpoint
folder under the shared checkpoint root, so a restarted query resumes where
it stopped.  Results are published idempotently: appends go through Spark's
exactly-once file sink, and per-micro-batch outputs are written to a
partition named by the batch id, which a replayed batch simply overwrites.
"""
