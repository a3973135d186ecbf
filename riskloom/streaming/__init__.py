"""Structured Streaming jobs that read from file sources.

No job uses a watermark, so late data is never dropped and the output matches a batch computation over
the rows processed so far. Progress is checkpointed in the output directory, and a micro-batch replayed
after a restart writes to the same path, so no rows are lost or duplicated.
"""
