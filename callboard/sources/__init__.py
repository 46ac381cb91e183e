"""Readers, declarations and sinks."""
