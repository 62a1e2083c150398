"""Run metrics counted while the data is written, not in a second pass.

``DataFrame.observe`` attaches aggregate expressions to the plan; Spark
computes them in the same tasks that write the output and hands them back when
the action (or micro-batch) ends.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from landfall.functions.payload import payload_length

METRIC_NAMES = ("records", "tombstones", "payload_bytes")

# Name of the observed sketch of payload sizes.
SIZE_SKETCH = "size_sketch"


def ingest_metric_columns(value: str = "value") -> list[Column]:
    """records, tombstones and payload_bytes over envelopes (one row per record)."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col(value).isNull(), F.lit(1))).alias("tombstones"),
        F.sum(payload_length(value)).alias("payload_bytes"),
    ]


@dataclass(frozen=True)
class IngestReport:
    """What one ingest run read and how long it took."""

    mode: str
    records: int
    tombstones: int
    payload_bytes: int
    elapsed_s: float
    size_sketch: bytes | None = field(default=None, repr=False)

    def as_dict(self) -> dict:
        """All counts and times; the sketch stays out, so the result can be printed as JSON."""
        return {name: value for name, value in asdict(self).items() if name != SIZE_SKETCH}


def observe_batch(records: DataFrame, name: str | None = None, *, sizes: bool = False) -> tuple[DataFrame, Observation]:
    """Attach the ingest metrics to a batch plan; read them after its action.

    With ``sizes`` a sketch of the payload sizes, a few kilobytes whatever their number, is
    taken too.  Sketches of several runs merge, see ``size_quantiles``.

    Each call gets its own observation name, so runs submitted side by side
    never read each other's metrics.
    """
    observation = Observation(name or f"ingest_{uuid.uuid4().hex[:12]}")
    sketch = [F.kll_sketch_agg_bigint(F.octet_length("value").cast("bigint")).alias(SIZE_SKETCH)] if sizes else []
    return records.observe(observation, *ingest_metric_columns(), *sketch), observation


def size_quantiles(sketch: Column, ranks: dict[str, float]) -> list[Column]:
    """Payload sizes at the given ranks over all runs of a group, merged from their sketches; NULL without payloads.

    The columns carry the names in ``ranks``.  Each is a real payload size whose rank is within 2% of the one asked for.
    """
    merged = F.kll_merge_agg_bigint(sketch)
    filled = F.when(F.kll_sketch_get_n_bigint(merged) > 0, merged)
    return [F.kll_sketch_get_quantile_bigint(filled, F.lit(rank)).alias(name) for name, rank in ranks.items()]


def observe_stream(records: DataFrame, name: str) -> DataFrame:
    """Attach the ingest metrics to a streaming plan; each progress report carries them."""
    return records.observe(name, *ingest_metric_columns())


def metrics_from(values: dict | None) -> dict[str, int]:
    """Normalise observed values (missing or NULL sums count as 0)."""
    values = values or {}
    return {name: int(values.get(name) or 0) for name in METRIC_NAMES}
