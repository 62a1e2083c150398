"""Device telemetry as a typed table: JSON payloads parsed strictly, unreadable ones kept in quarantine."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.duckdb_text import RECORDS_CTE, quote
from landfall.plans.tables import DEFAULT_TOPIC, archive
from landfall.session import fresh_folder
from landfall.sources.topic import TopicSource, read_topic

# Members of a reading and their column types.
MEMBERS = {
    "device": "string",
    "seq": "bigint",
    "temp_c": "double",
    "hum": "double",
    "bat": "double",
    "fw": "string",
    "status": "string",
    "note": "string",
    "samples": "array<double>",
}
MEMBER_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in MEMBERS.items())


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _whole(digits: str) -> int | float:
    # Longer numbers fit no bigint, and Python refuses to parse very long ones.
    return int(digits) if len(digits) <= 20 else float(digits)


def _number(value: object) -> float | None:
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _typed(value: object, kind: str) -> object:
    """A member's value if it is of its column's type, else None."""
    if kind == "string":
        # Half of a surrogate pair, which JSON can escape, has no place in UTF-8.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None
    if kind == "bigint":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(1 << 63) <= value < 1 << 63 else None
    if kind == "double":
        return _number(value)
    if not isinstance(value, list) or any(item is not None and _number(item) is None for item in value):
        return None
    return [_number(item) for item in value]


def reading(payload: bytes | None) -> dict | None:
    """The typed members of a payload that is exactly one JSON object in UTF-8, else None."""
    try:
        found = json.loads(bytes(payload or b"").decode("utf-8"), parse_constant=_refuse, parse_int=_whole)
    except (ValueError, RecursionError):
        return None
    return {name: _typed(found.get(name), kind) for name, kind in MEMBERS.items()} if isinstance(found, dict) else None


def land_readings(spark: SparkSession, source: TopicSource, output: str) -> None:
    """Parse a topic's payloads into a new Parquet folder: readings under ``readable=true``, the rest under ``readable=false``.

    Payloads that cannot be read keep their bytes in ``value``, beside their partition and
    offset.  Tombstones are left out.
    """

    @F.pandas_udf("string")
    def typed(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda payload: None if (found := reading(payload)) is None else json.dumps(found))

    records = read_topic(spark, source, columns=["timestamp", "value"]).where("value IS NOT NULL")
    parsed = records.withColumn("parsed", typed("value"))
    readable = F.col("parsed").isNotNull()
    members = F.from_json("parsed", MEMBER_COLUMNS, {"allowNonNumericNumbers": "true"})
    rows = parsed.select("partition", "offset", "timestamp", members.alias("members"), F.when(~readable, F.col("value")).alias("value"), readable.alias("readable"))
    rows.select("partition", "offset", "timestamp", "members.*", "value", "readable").write.partitionBy("readable").parquet(output)


def read_readings(spark: SparkSession, output: str, *, readable: bool = True) -> DataFrame:
    """The readings that ``land_readings`` wrote, or its quarantine: partition, offset and value."""
    schema = f"partition int, offset bigint, timestamp timestamp, {MEMBER_COLUMNS}, value binary, readable boolean"
    rows = spark.read.schema(schema).parquet(output).where(F.col("readable") == readable)
    return rows.drop("value", "readable") if readable else rows.select("partition", "offset", "value")


def telemetry_readings_table(spark: SparkSession, tables_dir: str, *, topic: str = DEFAULT_TOPIC, output: str | None = None) -> DataFrame:
    """Land the readings of all devices as a typed table, with unreadable payloads in quarantine, and read the table back."""
    output = output or fresh_folder(spark, "readings")
    land_readings(spark, archive(tables_dir, topic), output)
    return read_readings(spark, output)


# A member of the JSON document j if it has one of the given types.
_MEMBER = "CASE WHEN json_type(j, '$.{0}') IN ({1}) THEN CAST(j->>'$.{0}' AS {2}) END AS {0}"
_WHOLE, _ANY_NUMBER = "'BIGINT', 'UBIGINT'", "'BIGINT', 'UBIGINT', 'DOUBLE'"
_SQL_TYPES = {"string": ("'VARCHAR'", "VARCHAR"), "bigint": (_WHOLE, "BIGINT"), "double": (_ANY_NUMBER, "DOUBLE"), "array<double>": ("'ARRAY'", "DOUBLE[]")}

TELEMETRY_READINGS_SQL = f"""
WITH {RECORDS_CTE},
t AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM records WHERE topic = {quote(DEFAULT_TOPIC)}),
o AS (SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j FROM t)
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       {", ".join(_MEMBER.format(name, *_SQL_TYPES[kind]) for name, kind in MEMBERS.items())}
FROM o WHERE json_type(j) = 'OBJECT'
"""
