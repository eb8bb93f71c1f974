"""Structured Streaming jobs that keep per-entity state current.

Each job reads files as they arrive, drops rows already seen (streaming
deduplication keyed by the row identity, so that state is spread over the
cluster), and keeps bounded per-key state with ``applyInPandasWithState``.
Every change of a key's state is appended, with a per-key version, to a
file sink; the current table is the latest version of each key. The
checkpoint makes restarts exactly-once: a replayed batch rewrites nothing
twice.
"""
