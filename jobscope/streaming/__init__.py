"""Incremental jobs fed by the run-history stream.

History arrives as files; each job reads them with Structured Streaming and a
declared schema, and writes through ``foreachBatch`` sinks whose writes are
idempotent per micro-batch: a batch replayed after a failure leaves the same
tables as a single run. Checkpoints record which files were processed, so a
stop and restart neither loses nor repeats rows.
"""
