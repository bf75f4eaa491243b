"""Structured Streaming sinks and jobs over folders of interaction CSV files."""
