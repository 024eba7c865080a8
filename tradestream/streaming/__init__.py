"""Structured Streaming jobs. Each takes its sources, sinks, checkpoint and starting position."""
