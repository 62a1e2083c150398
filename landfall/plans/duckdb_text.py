"""SQL text shared by the DuckDB statements that state what the reports return.

Those statements serve as independent checks of the Spark plans: the tests
run them in DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F]"

# Hex patterns of well-formed UTF-8 sequences (Unicode table 3-7), one alternative per lead-byte range.
_VALID_UTF8_HEX = "|".join(
    [
        "[0-7][0-9A-F]",
        f"C[2-9A-F]{_CONT}",
        f"D[0-9A-F]{_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"E[1-9ABCEF]{_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0[9AB][0-9A-F]{_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)

# Hex patterns of maximal invalid subparts: a cut-short prefix of a well-formed
# sequence, else any single byte.  Each becomes one U+FFFD (EF BF BD).
_INVALID_UTF8_HEX = "|".join(
    [
        "E0[AB][0-9A-F]",
        f"E[1-9ABCEF]{_CONT}",
        "ED[89][0-9A-F]",
        f"F0[9AB][0-9A-F](?:{_CONT})?",
        f"F[1-3]{_CONT}(?:{_CONT})?",
        f"F48[0-9A-F](?:{_CONT})?",
        "[0-9A-F]{2}",
    ]
)


def payload_text_sql(blob: str) -> str:
    """DuckDB expression: the blob as UTF-8 text with U+FFFD for each maximal invalid subpart."""
    marked = f"regexp_replace(hex({blob}), '({_VALID_UTF8_HEX})|({_INVALID_UTF8_HEX})', '\\1-\\2_', 'g')"
    repaired = f"regexp_replace(regexp_replace({marked}, '-[0-9A-F]+_', 'EFBFBD', 'g'), '-_', '', 'g')"
    return (
        f"CASE WHEN {blob} IS NULL THEN NULL WHEN try(decode({blob})) IS NOT NULL "
        f"THEN decode({blob}) ELSE decode(unhex({repaired})) END"
    )


def landed_text_sql(blob: str) -> str:
    """DuckDB expression: the text default CSV landing reads back (trimmed, empty as NULL)."""
    return f"nullif(regexp_replace({payload_text_sql(blob)}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


# One row per record: archive copies are equal in every column.
RECORDS_CTE = "records AS (SELECT DISTINCT * FROM topic_records)"


def snapshot_cte(as_of_sql: str = "now()") -> str:
    """``snap``: per partition, the latest offset snapshot observed by ``as_of_sql``."""
    return (
        "snap AS (SELECT topic, \"partition\", arg_max(log_start_offset, observed_at) AS log_start_offset, "
        "arg_max(end_offset, observed_at) AS end_offset, max(observed_at) AS observed_at "
        f"FROM partition_offsets WHERE observed_at <= {as_of_sql} GROUP BY topic, \"partition\")"
    )
