"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything runs as Spark SQL expressions.  A span's place is the summed length of
the matches and of the gaps between them, in code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import documents, text_of

#: Lowest score of a reported span.
LEAST_SCORE = 0.6

#: Characters on either side of a match in which its context words count.
CONTEXT_CHARS = 60

#: What lies between matches on consecutive lines.
NEXT_LINE = r"^[^\n]*+\n[^\n]*+\z"

#: Elements added up at once by ``_running_sums``.
SUM_BLOCK = 256


class Kind(NamedTuple):
    """A kind of personal data. ``score`` holds without, ``near`` with a context word near the match or its list.

    With ``head``, a match is group 1 of the pattern, and only its first ``head``
    characters are used up, so that the next match may start inside it.  ``part`` gives
    the part of a match that is reported.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    near: float = 1.0
    words: str = ""
    head: int = 0
    part: Callable[[Column], Column] = lambda match: match


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod-97 check."""

    def add(rest: Column, i: Column) -> Column:
        # The first four characters come last; letters count as 10 to 35.
        point = F.ascii(F.substring(code, (i + 3) % F.length(code) + 1, F.lit(1)))
        return F.when(point < 65, rest * 10 + point - 48).otherwise(rest * 100 + point - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add) == 1


def _card(match: Column) -> Column:
    return let(_digits(match), lambda digits: F.length(digits).between(12, 19) & luhn(digits))


def _iban(match: Column) -> Column:
    return let(F.replace(match, F.lit(" "), F.lit("")), lambda code: F.length(code).between(15, 34) & mod97(code))


def _account(match: Column) -> Column:
    """The longest valid account number that a match starts with, as words may follow it; else its first four characters."""

    def longest(groups: Column) -> Column:
        starts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, F.lit(1), n), " "))
        return F.coalesce(F.get(F.filter(starts, _iban), F.lit(0)), F.left(match, F.lit(4)))

    return let(F.split(match, " "), longest)


# A match may start where the last one ended or where no character of its first part
# stands before it: elsewhere it would have started earlier.  This keeps long runs
# linear, as possessive quantifiers do.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
    Kind("iban", r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b))[A-Z0-9]{4}", _iban, 0.7, 1.0, r"(?i)iban|account|konto|cuenta|compte", 4, _account),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, 0.9, r"(?i)\bssns?\b|social security"),
)

#: Kinds that are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")


def _running_sums(values: Column) -> Column:
    """Sums of all values up to each one, block by block so that long arrays stay fast."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SUM_BLOCK))
    blocks = F.transform(starts, lambda start: total(F.slice(values, start, F.lit(SUM_BLOCK))))

    def sums(blocks: Column) -> Column:
        def up_to(_: Column, i: Column) -> Column:
            block = F.floor(i / SUM_BLOCK).cast("int")
            return total(F.slice(blocks, F.lit(1), block)) + total(F.slice(values, block * SUM_BLOCK + 1, i % SUM_BLOCK + 1))

        return F.transform(values, up_to)

    return let(blocks, sums)


def _in_context(gaps: Column, words: str) -> Column:
    """For each match between ``gaps``, whether a context word stands beside it or beside another one of its list.

    Matches at most ``CONTEXT_CHARS`` apart or on consecutive lines form a list, so
    that one heading counts for all of its numbers.
    """

    def sides(gap: Column, i: Column) -> Column:
        left, right = (F.when(side(gap, F.lit(CONTEXT_CHARS)).rlike(words), "y").otherwise("n") for side in (F.left, F.right))
        inner = (i > 0) & (i < F.size(gaps) - 1)
        joins = inner & ((F.char_length(gap) <= CONTEXT_CHARS) | gap.rlike(NEXT_LINE))
        return F.when(joins, F.greatest(left, right)).otherwise(F.concat_ws(" ", left, right))

    # One letter for each gap beside a match: a list of n matches has n + 1.
    lists = F.split(F.array_join(F.transform(gaps, sides), ""), " ")
    return F.flatten(F.transform(lists, lambda found: F.array_repeat(F.contains(found, F.lit("y")), F.length(found) - 1)))


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed matches of one kind as (start, kind_order, end, score)."""

    def place(matches: Column) -> Column:
        def between(gaps: Column) -> Column:
            last = lambda i: F.char_length(matches[F.greatest(i - 1, F.lit(0))])
            steps = F.transform(matches, lambda m, i: F.char_length(gaps[i]) + F.when(i > 0, F.lit(kind.head) if kind.head else last(i)).otherwise(0))
            # A gap after a match that was not used up begins with the rest of it.
            beside = F.transform(gaps, lambda gap, i: F.when(i > 0, F.substring(gap, last(i) - kind.head + 1, F.char_length(gap))).otherwise(gap)) if kind.head else gaps

            def spans(starts: Column, near: Column) -> Column:
                def span(match: Column, i: Column) -> Column:
                    score = F.when(~kind.valid(match), 0.0).when(near[i], kind.near).otherwise(kind.score)
                    return F.struct(starts[i].alias("start"), F.lit(order).alias("kind"), (starts[i] + F.char_length(match)).alias("end"), score.alias("score"))

                return F.filter(F.transform(matches, span), lambda s: s["score"] >= LEAST_SCORE)

            context = let(beside, lambda gaps: _in_context(gaps, kind.words)) if kind.words else F.transform(matches, lambda _: F.lit(True))
            return let(steps, lambda found: let(_running_sums(found), lambda starts: let(context, lambda near: spans(starts, near))))

        none = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")
        return F.when(F.size(matches) == 0, none).otherwise(let(F.split(text, kind.pattern, -1), between))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    return let(F.transform(found, kind.part), place)


def find_pii(docs: DataFrame, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """doc_id and its spans, an array of (start, kind, end, score) by start and then kind.

    ``kind`` is the position in ``kinds``, places are code points, the end exclusive.
    A NULL text has no spans; repeated rows and NULL ids are kept.
    """
    text = F.col("text")
    spans = F.array_sort(F.flatten(F.array(*(_spans(text, kind, order) for order, kind in enumerate(kinds)))))
    return docs.select("doc_id", text_of().alias("text")).select("doc_id", spans.alias("spans"))


def _joined(spans: Column, kinds: Sequence[Kind]) -> Column:
    names = F.array(*(F.lit(kind.name) for kind in kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found, base = find_pii(documents(spark, tables_dir)), F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    count = lambda order: F.size(F.filter("spans", lambda s: s["kind"] == order)).cast("long")
    return found.select(
        "doc_id",
        *(count(order).alias(f"n_{name}") for order, name in enumerate(BASE_KINDS)),
        F.sha2(_joined(base, KINDS), 256).alias("base_sha256"),
        _joined(F.col("spans"), KINDS).alias("spans"),
    )
