"""Reusable DataFrame operators: deduplication, offset-range joins, as-of lookups, snapshots, comparison, metrics."""

from landfall.operators.asof import asof_latest
from landfall.operators.compare import compare_digests, compare_multisets, count_values
from landfall.operators.metrics import IngestReport, observe_batch, observe_stream
from landfall.operators.ranges import (
    bounded_broadcast,
    choose_bucket_width,
    filter_to_ranges,
    localize,
    range_record_counts,
    records_in_ranges,
)
from landfall.operators.records import decode_payload, distinct_records, record_facts

__all__ = [
    "IngestReport",
    "asof_latest",
    "bounded_broadcast",
    "choose_bucket_width",
    "compare_digests",
    "compare_multisets",
    "count_values",
    "decode_payload",
    "distinct_records",
    "filter_to_ranges",
    "localize",
    "observe_batch",
    "observe_stream",
    "range_record_counts",
    "record_facts",
    "records_in_ranges",
]
