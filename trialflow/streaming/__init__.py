"""Structured Streaming jobs over live rig readings.

Every job reads readings as a file stream (any order, any micro-batches),
checkpoints its progress and writes each micro-batch's output under a folder
named by the batch id, so a batch replayed after a restart overwrites exactly
what it wrote before: nothing is lost or written twice.
"""
