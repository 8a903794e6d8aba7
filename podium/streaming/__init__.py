"""Structured Streaming jobs over arriving result files and medal decisions."""
