"""Structured Streaming ingest of raw logs into the event store."""

from vaultline.streaming.ingest import stream_hourly_activity, stream_ingest

__all__ = ["stream_ingest", "stream_hourly_activity"]
