"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of files as a stream and applies every micro-batch
with ``foreachBatch``.  Batch outputs are written under paths keyed by the
batch ID with overwrite semantics, so a batch that is replayed after a
failure rewrites exactly what it wrote before; progress (offsets and
operator state) lives in the stream's checkpoint folder below the shared
folder, so a restarted stream resumes where it stopped.
"""
