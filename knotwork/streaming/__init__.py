"""Structured Streaming jobs over the registry exports."""
