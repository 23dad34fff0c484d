"""Continuous jobs on Structured Streaming.

Each job reads a source folder as a stream and handles every micro-batch
with ``foreachBatch``.  Batch handlers write only through the versioned
store, tagging each write with the micro-batch id: a batch replayed after a
failure finds its writes already committed and adds nothing, and state is
always read as it stood before the batch.  Progress lives in the stream's
checkpoint, so a stopped job resumes where it left off.
"""
