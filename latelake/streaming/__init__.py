"""Structured Streaming jobs over a folder that keeps receiving delivery files.

Each job keeps a checkpoint, so it can be stopped after any micro-batch and
restarted where it left off; ``availableNow`` runs process what has arrived
and stop.
"""
