"""Structured Streaming jobs that process all available data, checkpoint their progress and stop."""
