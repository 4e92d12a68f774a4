"""Structured Streaming jobs that incrementally update workspace tables and resume from checkpoints."""
