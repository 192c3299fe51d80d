"""Streaming jobs that update a warehouse incrementally as data arrives.

Late data must never be dropped, so watermarks cannot be used to evict state. These streams
therefore keep no state on the executors. Each micro-batch is merged into persisted tables, using
a batch name that makes replay after a failure idempotent.
"""
