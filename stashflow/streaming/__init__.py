"""Structured Streaming jobs: the market watch as continuous queries.

Batch defines the semantics; the streams reproduce it on ordered input and count late
rows however late they are. What a stream must remember lies in tables that its
micro-batches add to, not in per-key state.
"""
