"""Whole jobs: Bronze, Silver and Gold layers, compaction, merges and the
named queries over a folder of input tables."""
