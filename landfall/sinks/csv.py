"""Headerless CSV landing of payload text.

The writer uses Spark's default CSV dialect: no header, UTF-8, ``\\n`` after
each record, no compression, fields quoted when they hold a comma, a quote or a
line break or start with ``#``, and ``"`` and ``\\`` escaped with a backslash.
Leading and trailing characters U+0000 to U+0020 are trimmed unless the caller
keeps white space, a NULL payload writes nothing, and an empty field reads back
as NULL.  Records can span lines, so a landed folder is read with
``multiLine``; such files cannot be split, which is why large landings should
bound their file size with ``max_records_per_file``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The one-column table a landed folder holds.
LANDED_SCHEMA = "value string"

# Records per landed file by default: multi-line CSV files are read whole by one
# task, so files are kept to a size one task reads quickly.
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


def csv_writer_options(
    *,
    keep_whitespace: bool = False,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Writer options shared by the batch and the streaming CSV sink (None: no file size bound).

    Header, encoding and compression are stated explicitly so the files stay
    headerless, UTF-8 and uncompressed whatever the defaults around them.
    """
    opts: dict[str, str] = {"header": "false", "encoding": "UTF-8", "compression": "none"}
    if keep_whitespace:
        opts["ignoreLeadingWhiteSpace"] = "false"
        opts["ignoreTrailingWhiteSpace"] = "false"
    if max_records_per_file is not None:
        if max_records_per_file <= 0:
            raise ValueError("max_records_per_file must be positive")
        opts["maxRecordsPerFile"] = str(int(max_records_per_file))
    opts.update({str(k): str(v) for k, v in (options or {}).items()})
    return opts


def write_csv(
    df: DataFrame,
    path: str,
    *,
    keep_whitespace: bool = False,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a one-column table of text once, as headerless CSV, into a new folder.

    Fails with PATH_ALREADY_EXISTS when ``path`` exists, even as an empty
    folder.  An empty input still gives a valid folder with a ``_SUCCESS`` file.
    The write is one stage with no shuffle: each task writes its own files.
    """
    if len(df.columns) != 1:
        raise ValueError(f"CSV landing takes one text column, got {df.columns}")
    opts = csv_writer_options(keep_whitespace=keep_whitespace, max_records_per_file=max_records_per_file, options=options)
    df.write.mode("errorifexists").options(**opts).csv(path)


def read_landed(spark: SparkSession, path: str | list[str], *, keep_whitespace: bool = False) -> DataFrame:
    """Read a landed folder, or several, back as one ``value`` column.

    A folder written by the streaming sink is read through its ``_spark_metadata``
    log, so only committed files count and stray files are ignored.
    """
    reader = spark.read.schema(LANDED_SCHEMA).option("multiLine", "true").option("lineSep", "\n")
    if keep_whitespace:
        reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    return reader.csv(path)
