"""Structured Streaming jobs: landing folders in, upserted result tables out.

Every job reads a folder of Parquet files as a stream with a declared schema,
keeps its running state in Spark's state store and upserts the keys that
changed in each micro-batch into a versioned result table. Progress and state
live under the checkpoint location, so a restarted job resumes at the first
unprocessed file: nothing is lost, and a replayed batch upserts the same
values again, so nothing is counted twice.
"""
