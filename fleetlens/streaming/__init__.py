"""Structured Streaming jobs over the trip API feed."""
