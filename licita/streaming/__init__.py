"""Continuous versions of the loads and merges, restartable from a checkpoint."""
