"""Structured Streaming forms of the jobs.

Each runner takes a streaming DataFrame (``spark.readStream``), applies the
same transform as the batch job and writes to a checkpointed sink, so a
stopped query resumes where it left off without losing or repeating output.
File sinks are exactly-once through their commit log; per-batch writers
overwrite a folder named after the batch id, which makes a replayed batch
idempotent.
"""
