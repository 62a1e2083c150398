"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The field tags the tokens of a line as begin, inside or outside of a secret.  It
sees a token's shape, the words before it and features of the whole file, and the
best tags of a line are decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import documents, map_batches, named, stored, text_of

#: Documents that the field is fitted on, taken by a hash of their id, and the most
#: windows of their tokens.
FIT_DOCUMENTS = 20_000
FIT_WINDOWS = 2_000
WINDOW_TOKENS = 24
# Numbers that are drawn for windows.
DRAWS = 1 << 40

#: What stands for a masked secret.
MASK = "[SECRET]"

#: Kinds of spans in the order in which they are reported; the field's own come last.
KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_TOKEN = re.compile(r"[A-Za-z0-9_+/-]+")
_NUMBER = re.compile("[0-9]+")
_KEYWORD = re.compile(r"passw|secret|token|api_?key|credential", re.ASCII | re.IGNORECASE)
# Secrets stand in lines with one of these or a keyword.
_SIGN = re.compile("[0-9:=]")
# What every keyword, and the id of an access key, begins with, in lower case.
_STEMS = ("passw", "secret", "token", "api", "credential", "akia")

OUTSIDE, BEGIN, INSIDE = range(3)
_NEVER = -1e9

# Features: a shape and a length class for every token, then single facts.
_SHAPES = ("lower", "title", "upper", "mixed", "joined", "digits", "hex", "alnum", "alnum_mixed", "alnum_joined")
_WORDLIKE = 5
_LENGTHS = (6, 12, 20, 32)
_FACTS = ("bias", "keyword", "after_keyword", "near_keyword", "assigned", "dotted", "at_sign", "key_id", "code_file", "secret_file", "changing", "long_changing", "long_often_changing")
_FIRST_FACT = len(_SHAPES) * (len(_LENGTHS) + 1)
FEATURES = _FIRST_FACT + len(_FACTS)
_FACT = {name: _FIRST_FACT + i for i, name in enumerate(_FACTS)}
#: Facts that can hold in a line without digits, keywords, "=" and ":".
_PLAIN_FACTS = ("dotted", "at_sign", "code_file", "secret_file")

Span = tuple[int, int, int]


def keyword_places(text: str) -> list[int]:
    """Where a keyword may begin, in order."""
    lower = text.lower()
    if len(lower) != len(text):
        # A letter became two; without it no place moves.
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    found = []
    for stem in _STEMS:
        at = lower.find(stem)
        while at >= 0:
            found.append(at)
            at = lower.find(stem, at + 1)
    return sorted(found)


def pattern_spans(text: str, places: list[int] | None = None) -> list[Span]:
    """Start, kind and end of every secret that a fixed pattern finds."""
    found, end = [], 0
    for place in keyword_places(text) if places is None else places:
        match = _ASSIGN.match(text, place) if place >= end else None
        if match:
            end = match.end()
            if len(match[1]) >= 6:
                found.append((place, 0, end))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _shape(token: str) -> int:
    """Index of the token's shape and length class."""
    plain = token.isalnum()
    if not any(c.isdigit() for c in token):
        shape = 4 if not plain else 0 if token.islower() else 2 if token.isupper() else 1 if token.istitle() else 3
    elif token.isdigit():
        shape = 5
    elif not plain:
        shape = 9
    else:
        shape = 6 if not token.strip("0123456789abcdef") else 7 if token.islower() or token.isupper() else 8
    return shape * (len(_LENGTHS) + 1) + sum(len(token) >= length for length in _LENGTHS)


def file_features(text: str) -> list[int]:
    """Facts about a whole text that hold for each of its tokens."""
    marks = sum(map(text.count, "={};"))
    return [_FACT["bias"], *[_FACT["code_file"]] * (marks * 200 > len(text)), *[_FACT["secret_file"]] * bool(_KEYWORD.search(text))]


def line_features(line: str, file: list[int]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Places of a line's tokens and the features of each."""
    places, rows = [], []
    end, since = 0, 9
    for match in _TOKEN.finditer(line):
        token, gap = match[0], line[end : match.start()]
        end = match.end()
        row = [_shape(token), *file]
        if since < 3:
            row.append(_FACT["after_keyword" if since == 1 else "near_keyword"])
        since += 1
        if _KEYWORD.search(token):
            row.append(_FACT["keyword"])
            since = 1
        if "=" in gap or ":" in gap:
            row.append(_FACT["assigned"])
        if gap == ".":
            row.append(_FACT["dotted"])
        if "@" in gap or line[end : end + 1] == "@":
            row.append(_FACT["at_sign"])
        if token.startswith("AKIA"):
            row.append(_FACT["key_id"])
        numbers = len(_NUMBER.findall(token)) if not token.isdigit() else 0
        if numbers:
            # Signs that secrets of any shape share: letters and digits in turns, over some length.
            row.append(_FACT["changing"])
            if len(token) >= 12:
                row.append(_FACT["long_often_changing" if numbers > 1 else "long_changing"])
        places.append(match.span())
        rows.append(row)
    return places, rows


class SecretTagger(NamedTuple):
    """Weights of features by tag, and of each tag after another."""

    emit: np.ndarray
    step: np.ndarray

    def tag(self, rows: list[list[int]]) -> list[int]:
        """The most likely tags of a line, by the Viterbi algorithm."""
        emit, step = self.emit.tolist(), self.step.tolist()
        best, back = [0.0, 0.0, _NEVER], []
        for n, row in enumerate(rows):
            came, scores = [], []
            for tag in range(3):
                before = [best[p] + step[p][tag] for p in range(3)] if n else [best[tag]]
                top = before.index(max(before))
                came.append(top)
                scores.append(before[top] + sum(emit[f][tag] for f in row))
            best = scores
            back.append(came)
        tags = [best.index(max(best))] if rows else []
        for came in reversed(back[1:]):
            tags.append(came[tags[-1]])
        return tags[::-1]

    def skips_plain_lines(self) -> bool:
        """Whether no plain line, without digits, keywords, "=" and ":", can hold a tagged secret.

        Then the best tags of such a line are known without decoding it: even the most
        secret-like word scores less than staying outside.
        """
        gain = self.emit - self.emit[:, :1]
        shapes = gain[: _WORDLIKE * (len(_LENGTHS) + 1)].max(axis=0)
        facts = np.maximum(gain[[_FACT[f] for f in _PLAIN_FACTS]], 0).sum(axis=0)
        most = gain[_FACT["bias"]] + shapes + facts
        turn = self.step.max() - self.step[OUTSIDE, OUTSIDE]
        return bool(most[BEGIN] + 2 * turn < 0 and most[INSIDE] + turn < 0)

    def spans(self, text: str, plain: bool, keywords: list[int]) -> list[Span]:
        """Tagged secrets of a text; plain lines, without digits, keywords, "=" and ":", are read only if ``plain``."""
        found: list[Span] = []
        file: list[int] = []
        for at, stop in _lines(text, plain, keywords):
            file = file or file_features(text)
            places, rows = line_features(text[at:stop], file)
            for (start, end), tag in zip(places, self.tag(rows), strict=True):
                if tag == BEGIN:
                    found.append((at + start, 3, at + end))
                elif tag == INSIDE and found:
                    found[-1] = (found[-1][0], 3, at + end)
        return found


def _lines(text: str, plain: bool, keywords: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the lines of a text; without ``plain`` only of those that are not plain."""
    at, left = 0, [*reversed(keywords)]
    while at < len(text):
        if not plain:
            while left and left[-1] < at:
                left.pop()
            sign = _SIGN.search(text, at)
            telling = min(sign.start() if sign else len(text), left[-1] if left else len(text))
            if telling == len(text):
                return
            at = text.rfind("\n", at, telling) + 1 or at
        stop = text.find("\n", at)
        stop = len(text) if stop < 0 else stop
        yield at, stop
        at = stop + 1


def _windows(text: str, unknown: int | None = None) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Training windows: features of tokens and their tags according to the fixed patterns.

    They come from the first line of a text and from every line that is not plain.  With
    ``unknown``, that kind's pattern gives no tags, and lines with a secret that only it
    finds are left out: how well the field then finds that kind tells what it adds.
    """
    keywords = keyword_places(text)
    spans = sorted((value_start(text, start, end) if kind == 0 else start, end, kind) for start, kind, end in pattern_spans(text, keywords))
    # Secrets in order, those that overlap as one.
    starts: list[int] = []
    ends: list[int] = []
    for start, end, kind in spans:
        if kind == unknown:
            continue
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    known = list(zip(starts, ends, strict=True))
    left_out = [(start, end) for start, end, kind in spans if kind == unknown and not any(a < end and start < b for a, b in known)]
    file, first = file_features(text), (0, text.find("\n") if "\n" in text else len(text))
    for at, stop in dict.fromkeys([first, *_lines(text, False, keywords)]):
        if any(start < stop and at < end for start, end in left_out):
            continue
        places, rows = line_features(text[at:stop], file)
        tags: list[int] = []
        for start, end in places:
            before = bisect(starts, at + end - 1) - 1
            inside = before >= 0 and ends[before] > at + start
            tags.append(OUTSIDE if not inside else BEGIN if not tags or tags[-1] == OUTSIDE else INSIDE)
        for n in range(0, len(rows), WINDOW_TOKENS):
            yield rows[n : n + WINDOW_TOKENS], tags[n : n + WINDOW_TOKENS]


def value_start(text: str, start: int, end: int) -> int:
    """Where the assigned value in ``text[start:end]`` begins."""
    match = _ASSIGN.match(text, start, end)
    return match.start(1) if match else start


def fit_tagger(windows: list[tuple[list[list[int]], list[int]]], steps: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> SecretTagger:
    """Maximise the conditional likelihood of the windows' tags by gradient ascent.

    Without windows every token is outside.
    """
    emit, step = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    step[OUTSIDE, INSIDE] = _NEVER
    if not windows:
        emit[_FACT["bias"]] = [0, _NEVER, _NEVER]
        return SecretTagger(emit, step)
    n, length = len(windows), WINDOW_TOKENS
    width = max(len(row) for rows, _ in windows for row in rows)
    # Features by number; FEATURES itself fills short rows and weighs nothing.
    active, tags, mask = np.full((n, length, width), FEATURES), np.zeros((n, length), int), np.zeros((n, length), bool)
    for i, (rows, own) in enumerate(windows):
        tags[i, : len(own)], mask[i, : len(own)] = own, True
        for t, row in enumerate(rows):
            # Every other window is learned without exact shapes, so that a secret of a new shape is known by its other signs.
            active[i, t, : len(row)] = row if i % 2 else [f if f >= _FIRST_FACT else FEATURES for f in row]
    # An inside tag that opens a window is the rest of a secret cut by it.
    tags[:, 0] = np.where(tags[:, 0] == INSIDE, BEGIN, tags[:, 0])
    truth = np.eye(3)[tags] * mask[..., None]
    pairs = mask[:, 1:]
    seen = np.einsum("nti,ntj->ij", truth[:, :-1] * pairs[..., None], truth[:, 1:])
    flat = active.ravel()
    moments = [np.zeros_like(emit), np.zeros_like(step)]
    for n_step in range(steps):
        scores = np.vstack([emit, np.zeros(3)])[active].sum(axis=2)
        scores[:, 0, INSIDE] = _NEVER
        move = np.exp(step)
        local = np.exp(np.clip(scores - scores.max(axis=2, keepdims=True), -60, 0))
        local[:, 0, INSIDE] = 0
        forward, back = np.zeros_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (forward[:, t - 1] @ move) * local[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            then = (local[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(pairs[:, t, None], then / then.sum(axis=1, keepdims=True), 1.0)
        belief = forward * back
        belief *= mask[..., None] / belief.sum(axis=2, keepdims=True)
        joint = forward[:, :-1, :, None] * move * (local * back)[:, 1:, None, :]
        joint *= pairs[..., None, None] / joint.sum(axis=(2, 3), keepdims=True)
        missing = np.repeat((truth - belief).reshape(-1, 3), width, axis=0)
        by_feature = np.stack([np.bincount(flat, missing[:, tag], FEATURES + 1)[:FEATURES] for tag in range(3)], axis=1)
        slopes = [by_feature / n - penalty * emit, (seen - joint.sum(axis=(0, 1))) / n]
        slopes[1] -= penalty * np.where(step > _NEVER / 2, step, 0)
        for value, moment, slope in zip((emit, step), moments, slopes, strict=True):
            moment *= 0.9
            moment += 0.1 * slope**2
            value += np.where(value > _NEVER / 2, rate * slope / (np.sqrt(moment) + 1e-3), 0) / (1 + n_step / 30)
    return SecretTagger(emit, step)


def learn_tagger(docs: DataFrame) -> SecretTagger:
    """Fit the field on the secrets that the fixed patterns find in a bounded choice of documents.

    Of their windows, those with a secret come first, then any others by a hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = [(rows, tags, any(tags)) for rows, tags in _windows(text.as_py()) if rows]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)], ["features", "tags", "secret"])

    numbers = pa.list_(pa.int32())
    kinds = pa.list_(numbers), numbers, pa.bool_()
    chosen = F.broadcast(docs.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS).distinct())
    read = map_batches(docs.join(chosen, "doc_id").select(text_of().alias("text")), run, "features array<array<int>>, tags array<int>, secret boolean")
    windows = stored(read.withColumn("draw", F.pmod(F.xxhash64("features", "tags"), F.lit(DRAWS))), "secret-windows")
    sizes = {row.secret: row["count"] for row in windows.groupBy("secret").count().collect()}
    half = FIT_WINDOWS // 2
    picked = []
    for secret, size in sizes.items():
        # Most windows are left on the executors: about twice as many come as are needed, or all of a few.
        share = DRAWS if size <= 2 * half else 2 * half * DRAWS // size
        picked += windows.filter((F.col("secret") == secret) & (F.col("draw") < share)).orderBy("draw", F.xxhash64("tags", "features")).limit(half).collect()
    return fit_tagger([(row.features, row.tags) for row in picked])


def all_spans(text: str, tagger: SecretTagger, plain: bool) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: those and tagged ones that overlap none of them."""
    keywords = keyword_places(text)
    base = sorted(pattern_spans(text, keywords))
    added = [s for s in tagger.spans(text, plain, keywords) if not any(a < s[2] and s[0] < b for a, _, b in base)]
    return base, sorted([*base, *added])


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Each row of ``docs`` as a struct ``row`` with the spans of its secrets and a text without them.

    ``base`` has the spans of the fixed patterns and ``spans`` all, as (start, kind,
    end) in code points; in ``clean`` every secret is replaced by ``MASK``.  A NULL text has
    none and stays NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = not tagger.skips_plain_lines()
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            base, spans, clean = [], [], []
            for value in batch.column(0):
                text = value.as_py()
                own, every = all_spans(text, tagger, plain) if text else ([], [])
                base.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in own])
                spans.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in every])
                clean.append(masked(text, every) if every else text)
            columns = [batch.column(1), pa.array(base, span), pa.array(spans, span), pa.array(clean, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "base", "spans", "clean"])

    # One field more, under a new name, as a row may have no other columns.
    spare = F.lit(0).alias("_" * (1 + max(map(len, docs.columns))))
    rows = docs.select("text", F.struct(*(named(c) for c in docs.columns if c != "text"), spare).alias("row"))
    kind = "array<struct<start:int,kind:int,end:int>>"
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(f"base {kind}, spans {kind}, clean string")])
    return map_batches(rows, run, schema)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with ``MASK`` for every secret; the name that a value is assigned to stays."""
    parts, at = [], 0
    for start, kind, end in spans:
        start = max(at, value_start(text, start, end) if kind == 0 else start)
        if end > start:
            parts += [text[at:start], MASK]
            at = end
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with its secrets masked in column ``text``; all rows and other columns stay, and so does a NULL text."""
    found = find_secrets(docs, learn_tagger(docs))
    return found.select(*(F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = find_secrets(docs, learn_tagger(docs))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
