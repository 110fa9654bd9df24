"""Structured Streaming jobs.

Each stream reuses its batch operator and gives the same final result on the
same ordered input, whatever the micro-batch split and across a restart from
its checkpoint. Micro-batches of the request and feed logs arrive in seq
(arrival) order; stateful ledgers are published as numbered versions keyed by
the batch id, so a replayed batch is skipped instead of applied twice.
"""
