"""Document fingerprints that tell what two versions have apart: invertible Bloom lookup sketches.

A text's paragraphs are hashed into the cells of a small sketch.  Subtracting two
sketches cancels the paragraphs they share, and peeling the cells that hold a single
digest recovers the others.  If too many differ for the small sketch, both texts are
compared again with larger ones.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import text_of
from landfall.llm.pii import let

#: A longer line counts as several paragraphs of so many characters.
PARAGRAPH_CHARS = 128

#: Every digest falls into one cell of each row of a sketch.
ROWS = 4
ROW_CELLS = 16

#: A retry deals the digests out to several sketches of the same size, which keeps it
#: linear: at first so many to each, then half as many each time.
DEALT = 36
RETRIES = 16
FEW = 8

#: Rounds after which peeling has long ended.
PEEL_ROUNDS = 24


def _item(key: Column, check: Column, n: Column) -> Column:
    """A digest with its check and its place in each row of cells, given by other bits for each."""
    places = (F.shiftright(key, 40 + 4 * row).bitwiseAND(F.lit(ROW_CELLS - 1)).cast("int").alias(f"row{row}") for row in range(ROWS))
    return F.struct(n.alias("n"), key.alias("key"), check.alias("check"), *places)


def digests(text: Column) -> Column:
    """Distinct paragraph digests of a text, each with its own hash as a check."""
    parts = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    keys = F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))
    return F.transform(keys, lambda key: _item(key, F.xxhash64(key), F.lit(1)))


def _combined(cell: Column, other: Column, sign: int) -> Column:
    return F.struct(
        (cell["n"] + other["n"] if sign > 0 else cell["n"] - other["n"]).alias("n"),
        cell["key"].bitwiseXOR(other["key"]).alias("key"),
        cell["check"].bitwiseXOR(other["check"]).alias("check"),
    )


def _with_items(rows: list[Column], items: Column, sign: int) -> Column:
    """Rows of cells after each item was added to, or taken from, its cell in each."""

    def row(cells: Column, name: str) -> Column:
        after = lambda cell, place: F.aggregate(items, cell, lambda total, item: F.when(item[name] == place, _combined(total, item, sign)).otherwise(total))
        return F.transform(cells, after)

    return F.concat(*(row(cells, f"row{n}") for n, cells in enumerate(rows)))


def sketch(items: Column) -> Column:
    """Cells with the number, keys and checks of the digests that fall into each."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return _with_items([F.array_repeat(empty, ROW_CELLS)] * ROWS, items, 1)


def peel(difference: Column) -> Column:
    """How many digests two sketches have apart, from their difference; NULL if too many to recover."""

    def single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (F.xxhash64(cell["key"]) == cell["check"])

    def peeled(state: Column, _: Column) -> Column:
        def removed(found: Column) -> Column:
            rows = [F.slice(state["cells"], 1 + row * ROW_CELLS, ROW_CELLS) for row in range(ROWS)]
            return F.struct(_with_items(rows, found, -1).alias("cells"), (state["found"] + F.size(found)).alias("found"), F.lit(False).alias("done"))

        ended = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("done"))
        taken = F.transform(F.array_distinct(F.filter(state["cells"], single)), lambda cell: _item(cell["key"], cell["check"], cell["n"]))
        return F.when(state["done"], state).otherwise(let(taken, lambda found: F.when(F.size(found) == 0, ended).otherwise(removed(found))))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("done"))
    empty = lambda state: F.forall(state["cells"], lambda cell: (cell["n"] == 0) & (cell["key"] == 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, peeled, lambda state: F.when(empty(state), state["found"]))


def _retried(signed: Column, deal: Column) -> Column:
    """Digests apart when those of both sides are dealt out to ``deal`` sketches; NULL once any fails.

    The other side's digests count as -1, so that adding them subtracts its sketch.
    For many sketches the digests are sorted by sketch, and each takes a slice, so that the
    time grows with their number; for a few, picking them out is faster.
    """
    picked = lambda n: let(F.filter(signed, lambda item: F.pmod(item["key"], deal) == n), sketch)
    few = F.aggregate(F.sequence(F.lit(0), deal - 1), F.lit(0), lambda total, n: F.when(total.isNotNull(), total + peel(picked(n))))

    def peeled(dealt: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(dealt, i - 1)["sketch"] != F.get(dealt, i)["sketch"])
        places = F.sequence(F.lit(0), F.size(dealt) - 1)
        part = lambda start, end: let(F.transform(F.slice(dealt, start + 1, end - start), lambda item: item["item"]), sketch)
        add = lambda starts: lambda total, n: F.when(total.isNotNull(), total + peel(part(F.get(starts, n), F.coalesce(F.get(starts, n + 1), F.size(dealt)))))
        return let(F.filter(places, first), lambda starts: F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0), add(starts)))

    dealt = F.transform(signed, lambda item: F.struct(F.pmod(item["key"], deal).alias("sketch"), item.alias("item")))
    return F.when(deal <= FEW, few).otherwise(let(F.sort_array(dealt), peeled))


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs that two texts have in common, from ``sketched`` of each; 1 if neither has any."""
    first = peel(F.zip_with(one["cells"], other["cells"], lambda a, b: _combined(a, b, -1)))
    signed = F.concat(one["items"], F.transform(other["items"], lambda item: _item(item["key"], item["check"], F.lit(-1))))
    keys = lambda side: F.transform(side["items"], lambda item: item["key"])
    compared = F.size(F.array_except(keys(one), keys(other))) + F.size(F.array_except(keys(other), keys(one)))

    def larger(items: Column) -> Column:
        retry = lambda found, n: F.when(found.isNotNull(), found).otherwise(_retried(items, (F.ceil(F.size(items) / DEALT) * F.pow(F.lit(2), n)).cast("int")))
        return F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES - 1)), F.lit(None).cast("int"), retry)

    # Should every retry fail, the digests themselves are compared.
    apart = let(first, lambda found: F.when(found.isNotNull(), found).otherwise(F.coalesce(let(signed, larger), compared)))
    total = F.size(one["items"]) + F.size(other["items"])
    return let(apart, lambda found: F.when(total == 0, 1.0).otherwise((total - found) / (total + found)))


def sketched(text: Column) -> Column:
    """A text's paragraph digests and its sketch: what ``likeness`` compares and ``fingerprint`` shows."""
    return let(digests(text), lambda items: F.struct(items.alias("items"), sketch(items).alias("cells")))


def fingerprint(sketches: Column) -> Column:
    """The sketch of a text as text: for each cell how many digests it holds and their combination."""
    return F.array_join(F.transform(sketches["cells"], lambda cell: F.concat_ws(".", cell["n"], F.hex(cell["key"]))), " ")


def compare_versions(rows: DataFrame, text: str = "text", other: str = "other") -> DataFrame:
    """Fingerprints of two versions of every text and how near they are.

    Returns doc_id, fingerprint, other_fingerprint and near, the share of paragraphs that
    the versions have in common.  A NULL text counts as empty; two empty texts are alike.
    """
    found = rows.select("doc_id", sketched(text_of(text)).alias("one"), sketched(text_of(other)).alias("two"))
    return found.select("doc_id", fingerprint(F.col("one")).alias("fingerprint"), fingerprint(F.col("two")).alias("other_fingerprint"), likeness(F.col("one"), F.col("two")).alias("near"))
