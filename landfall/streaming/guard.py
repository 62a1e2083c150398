"""Keeping each streaming output folder paired with one checkpoint.

The file sink skips batch ids it has already committed.  A query started with a
new checkpoint on an output that holds committed batches restarts its batch ids
at 0, so the sink silently drops its first batches: records are lost with no
error.  Before a start, ``claim_output`` refuses that situation.  The owning
checkpoint is recorded in a small ``_landfall_checkpoint`` file in the output
folder; names starting with ``_`` are ignored by Spark readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from landfall import fs

OWNER_FILE = "_landfall_checkpoint"
SINK_LOG = "_spark_metadata"


class OutputInUseError(RuntimeError):
    """The output folder belongs to another checkpoint or writer."""


def committed_batches(spark: SparkSession, output: str) -> list[str]:
    """Batch entries of the file sink's log in ``output`` (empty if none)."""
    return [n for n in fs.list_names(spark, f"{output}/{SINK_LOG}") if not n.startswith(".")]


def checkpoint_batches(spark: SparkSession, checkpoint: str) -> list[str]:
    """Planned or committed batch entries in a streaming checkpoint (empty for a new one).

    A checkpoint whose last commit marker was lost still has its offsets log,
    so it counts as existing and may resume (replaying that batch).
    """
    names = fs.list_names(spark, f"{checkpoint}/offsets") + fs.list_names(spark, f"{checkpoint}/commits")
    return [n for n in names if not n.startswith(".")]


def claim_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Record ``checkpoint`` as the owner of ``output``, or refuse if another owns it.

    Refuses when the folder names another checkpoint as owner, when it holds
    committed batches but the checkpoint is new, or when it holds a batch job's
    output (``_SUCCESS``), whose rows a stream's folder read would ignore.
    """
    owner_path = f"{output}/{OWNER_FILE}"
    wanted = fs.qualify(spark, checkpoint)
    owner = fs.read_text(spark, owner_path)
    if owner is not None and owner.strip() != wanted:
        raise OutputInUseError(f"{output} is written by checkpoint {owner.strip()}, not {wanted}")
    names = fs.list_names(spark, output)
    if "_SUCCESS" in names:
        raise OutputInUseError(f"{output} holds a batch job's output; use a folder of its own")
    if committed_batches(spark, output) and not checkpoint_batches(spark, checkpoint):
        # Also when the owner matches: a checkpoint recreated at the same path starts over at batch 0.
        raise OutputInUseError(f"{output} holds committed batches but checkpoint {wanted} has none; refusing to start over")
    if owner is not None:
        return
    try:
        fs.write_text(spark, owner_path, wanted + "\n")
    except Exception:
        # Another start claimed the folder at the same moment; only its owner may go on.
        owner = fs.read_text(spark, owner_path)
        if owner is None or owner.strip() != wanted:
            raise OutputInUseError(f"{output} was claimed by checkpoint {owner and owner.strip()}, not {wanted}") from None
