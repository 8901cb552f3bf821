"""Structured Streaming into warehouse tables, history tables, rollups and monitors."""

from tablewright.streaming.feeds import (
    Sink,
    drain,
    parquet_stream,
    raw_file_stream,
    start,
)
from tablewright.streaming.monitor import MissingParent, StreamMonitor
from tablewright.streaming.rollup import StreamRollup

__all__ = [
    "MissingParent",
    "Sink",
    "StreamMonitor",
    "StreamRollup",
    "drain",
    "parquet_stream",
    "raw_file_stream",
    "start",
]
