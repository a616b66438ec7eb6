"""Structured Streaming jobs over arriving readings and landed log lines.

Each job reads its source as a file stream and merges every micro-batch
into a keyed table with ``foreachBatch``.  Merges are idempotent, so a
batch replayed after a failure changes nothing; progress is saved in a
checkpoint folder, so a stopped job resumes where it left off.
"""
