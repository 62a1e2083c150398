"""Quality rules whose strictness depends on the host of a document.

Every text is measured and held against rules.  A few drop it anywhere.  The others are
milder signs of junk that good pages show at times, so they count only on hosts where
they are common: failures are added up by host, each host's rate is drawn towards
that of all hosts by an empirical beta prior, and the verdict is joined back to the
documents.  A document that passes every rule stays, whatever its host.  Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import documents, join_groups, stored, text_of
from landfall.llm.pii import let

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Words in a window whose repetition counts.
WINDOW = 3

#: Fewest words of a text, and the most of them, in percent, that may lie in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

#: Rules that count on hosts where they fail often, on the columns of ``measures``.
HOST_RULES = {
    "symbols": "100 * n_symbols > 3 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * n_lines",
    "repeated_words": "100 * n_repeat_words > 25 * n_words",
}

#: Failure rate of a rule, after shrinking, from which it counts on a host.
STRICT_RATE = 0.02


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters stands in a text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows of ``WINDOW`` words found twice or more."""

    def places(windows: Column) -> Column:
        """Where windows stand that equal the one before or after them in sorted order."""
        alike = lambda one, other: F.coalesce(one["window"] == other["window"], F.lit(False))
        twice = lambda item, i: F.when(alike(item, F.get(windows, i - 1)) | alike(item, F.get(windows, i + 1)), item["place"])
        return F.sort_array(F.array_compact(F.transform(windows, twice)))

    def covered(at: Column) -> Column:
        """Each window covers its words up to the next one's first."""
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda place, after: F.least(F.coalesce(after - place, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    window = lambda i: F.struct(F.xxhash64(*(F.get(words, i + n) for n in range(WINDOW))).alias("window"), i.alias("place"))
    every = F.when(F.size(words) < WINDOW, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size(words) - WINDOW))
    found = let(F.sort_array(F.transform(every, window)), places)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(found, lambda at: F.when(F.size(at) == 0, 0).otherwise(covered(at)))).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text by name: words, their code points, symbols, lines with a word, repeated lines and repeated words."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    line_counts = let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    word_counts = let(words, lambda found: F.struct(F.size(found).cast("long").alias("n_words"), _repeated_words(found).alias("n_repeat_words")))
    return {
        "words": word_counts,
        "word_chars": F.char_length(text).cast("long") - _occurrences(text, WHITE_SPACE),
        "n_symbols": _occurrences(text, SYMBOLS),
        "lines": line_counts,
    }


def measure(docs: DataFrame, host: str) -> DataFrame:
    """The counts of every text with its doc_id and host."""
    found = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), *(value.alias(name) for name, value in measures(text_of()).items()))
    return found.select("doc_id", "host", "words.n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "words.n_repeat_words")


def shrunken_rates(hosts: DataFrame, failures: list[str]) -> DataFrame:
    """``hosts`` with its columns of failures among ``n_docs`` documents replaced by rates drawn towards the rate of all hosts.

    The prior's mean is the overall rate.  Its weight, in documents, follows from how much
    more the hosts' rates differ than chance would have it: little weight if they
    really differ, much if they do not, so that small hosts are judged by what is
    known of all hosts.
    """
    total = F.sum("n_docs")
    spread = hosts.agg(total.alias("docs"), F.count("*").alias("hosts"), *((F.sum(name) / total).alias(name) for name in failures)).first()
    if not spread["hosts"]:
        return hosts
    variance = lambda name: F.sum(F.col("n_docs") * F.pow(F.col(name) / F.col("n_docs") - spread[name], 2)) / spread["docs"]
    found = hosts.agg(*(variance(name).alias(name) for name in failures)).first()
    rates = []
    for name in failures:
        mean, chance = spread[name], spread[name] * (1 - spread[name])
        real = max(found[name] - chance * spread["hosts"] / spread["docs"], 1e-6)
        weight = max(chance / real - 1, 1.0)
        rates.append(((F.col(name) + weight * mean) / (F.col("n_docs") + weight)).alias(name))
    return hosts.select(*(c for c in hosts.columns if c not in failures), *rates)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs`` with its counts and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and failed_rules, the host rules that drop it.  A NULL text has no words and
    so is dropped like an empty one; documents without a host share one.  Repeated rows are judged
    alike and count each.  No rows give no rows.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fails = [F.expr(rule).alias(name) for name, rule in HOST_RULES.items()]
    rows = stored(measure(docs, host).select("*", base.alias("base_failed"), *fails), "text-measures")
    counted = rows.groupBy("host").agg(F.count("*").alias("n_docs"), *(F.count_if(name).alias(name) for name in HOST_RULES))
    hosts = shrunken_rates(stored(counted, "host-failures"), list(HOST_RULES))
    verdicts = hosts.select("host", "n_docs", *((F.col(name) >= STRICT_RATE).alias(f"strict_{name}") for name in HOST_RULES))
    judged = join_groups(rows, verdicts, "host", "n_docs", rows.count())
    failed = F.array_compact(F.array(*(F.when(F.col(name) & F.col(f"strict_{name}"), F.lit(name)) for name in HOST_RULES)))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the rules of its source keep it."""
    return judge(documents(spark, tables_dir))
