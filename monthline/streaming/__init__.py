"""Structured Streaming jobs over landing folders, restartable from a checkpoint."""
