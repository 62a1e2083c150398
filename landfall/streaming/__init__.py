"""Structured Streaming ingest: the checkpointed CSV stream and how it is run and stopped."""

from landfall.streaming.guard import OutputInUseError, claim_output
from landfall.streaming.ingest import (
    IngestStream,
    drain_available,
    run_time_bounded,
    run_until_stopped,
    start_ingest_stream,
)

__all__ = [
    "IngestStream",
    "OutputInUseError",
    "claim_output",
    "drain_available",
    "run_time_bounded",
    "run_until_stopped",
    "start_ingest_stream",
]
