"""Structured Streaming jobs that keep stored tables current as source rows arrive.

Every job reads its source with ``readStream``, keeps progress in a checkpoint folder
(so a stopped job restarts where it left off) and applies each micro-batch with an
idempotent merge, so a batch replayed after a failure changes nothing.
"""
