"""Batch landing: the Spark jobs against DuckDB statements of what they must return."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException


def test_existing_folder_is_refused(spark, sf001, scratch, tmp_path):
    from landfall.sinks.csv import write_csv

    empty = spark.createDataFrame([], "value string")
    write_csv(empty, scratch)
    with pytest.raises(AnalysisException):
        write_csv(empty, scratch)


def test_empty_input_gives_valid_empty_folder(spark, scratch):
    from landfall.sinks.csv import read_landed, write_csv

    write_csv(spark.createDataFrame([], "value string"), scratch)
    assert read_landed(spark, scratch).count() == 0
