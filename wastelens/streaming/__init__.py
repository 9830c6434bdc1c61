"""Structured Streaming jobs over delivered feed files as they land."""

from wastelens.streaming.feed_streams import (
    compact_monthly_stream_totals,
    compact_running_totals,
    read_monthly_stream_totals,
    read_running_totals,
    read_silence_alerts,
    start_feed_ingest,
    start_monthly_totals,
    start_running_totals,
    start_silence_alerts,
)

__all__ = [
    "compact_monthly_stream_totals",
    "compact_running_totals",
    "read_monthly_stream_totals",
    "read_running_totals",
    "read_silence_alerts",
    "start_feed_ingest",
    "start_monthly_totals",
    "start_running_totals",
    "start_silence_alerts",
]
