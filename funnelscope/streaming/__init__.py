"""Structured Streaming jobs: monthly exposure counts and the ticket-item table.

Both sinks use ``foreachBatch`` writing one folder per batch id with overwrite,
so a batch replayed after a restart replaces its own output and nothing is lost
or counted twice; the checkpoint records which batches committed.
"""
