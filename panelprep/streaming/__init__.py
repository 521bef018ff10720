"""Structured Streaming jobs over panel rows and late corrected copies."""
