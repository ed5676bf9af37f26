"""Structured Streaming: topic and capture sources, keyed-state folds, batch-keyed sinks."""
