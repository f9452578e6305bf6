"""Structured Streaming jobs over arriving transactions, drop lines and requests.

Every job checkpoints its progress (offsets and state) under a caller-given
folder, so a restart resumes exactly where it stopped. Sinks are either the
file sink (exactly once by its own log) or ``foreachBatch`` writes keyed by
batch id with dynamic partition overwrite, so a replayed batch replaces its
own output instead of adding to it.
"""
