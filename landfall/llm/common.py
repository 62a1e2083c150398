"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.plans.tables import load
from landfall.session import stored

__all__ = ["documents", "join_groups", "load", "map_batches", "named", "stored", "text_of"]

#: A group with more than this share of all rows is joined by broadcast; at most
#: its inverse, 1000, such groups can exist, whatever the data.
HEAVY_SHARE = 0.001


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's documents table."""
    return load(spark, tables_dir, "documents")


def text_of(column: str = "text") -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def named(column: str) -> Column:
    """A column by its name, whatever characters that has."""
    return F.col(f"`{column.replace('`', '``')}`")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` whose Python workers can import this package.

    Workers on the same machine find it where it was imported from; on a cluster
    it must be installed or sent with ``--py-files``.
    """
    import landfall

    environment, root = df.sparkSession.sparkContext.environment, os.path.dirname(os.path.dirname(os.path.abspath(landfall.__file__)))
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return df.mapInArrow(run, schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` joined with the one row per ``key`` of ``groups``, without a hot task.

    ``size`` names the groups' column of rows per key and ``total`` their sum, so
    that the few groups above ``HEAVY_SHARE`` of all rows can be broadcast; no key
    left for the shuffled join is larger than that share.  Both inputs are read
    twice, so they should be stored tables.
    """
    heavy = F.col(size) > total * HEAVY_SHARE
    large = F.broadcast(groups.filter(heavy))
    spread = rows.join(F.broadcast(groups.filter(heavy).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(spread.join(groups.filter(~heavy), key))
