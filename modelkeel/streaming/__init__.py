"""Structured Streaming jobs. Each processes the available files, checkpoints its progress and stops."""
