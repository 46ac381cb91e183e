"""Structured Streaming loads over delivered CSV lines."""
