"""Structured Streaming versions of the roll-ups and of scoring.

A stream of Parquet files is aggregated with the same roll-up parts as the
batch jobs; Spark keeps the per-applicant aggregation state in its state
store and checkpoint, so a restarted query resumes where it stopped.  Results
go to a keyed result table whose writes are idempotent per micro-batch.
"""
