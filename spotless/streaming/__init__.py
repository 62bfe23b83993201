"""Incremental cleaning of landing files with Structured Streaming."""

from spotless.streaming.incremental import clean_landing_stream, refuse_cross_row

__all__ = ["clean_landing_stream", "refuse_cross_row"]
