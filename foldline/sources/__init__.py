"""Readers, typed loaders and sinks."""
