"""Incremental cleaning of an append-only raw event log."""

from cartwheel.streaming.clean_stream import run_clean_stream, start_clean_stream, streaming_clean_events

__all__ = ["run_clean_stream", "start_clean_stream", "streaming_clean_events"]
