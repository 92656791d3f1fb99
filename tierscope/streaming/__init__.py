"""Structured Streaming versions of the price and click jobs.

Every stream keeps its progress in a checkpoint folder, so a restart after a
stop resumes where the last committed micro-batch ended. Writers are keyed by
the micro-batch id, so a batch that is replayed after a failure rewrites its
own output instead of adding to it.
"""
