"""Periodic runs: the same words over and over, as generators stuck in a loop and broken pages leave them.

Seed and extend.  In a run of period q, every window of words stands again q words
later, and the run overlaps its own copy by at least so many words that a window of
known length fits in.  Windows of that length are looked up in each document, two
neighbouring places of one window make a seed on the diagonal of their distance, and
seeds are extended word by word as far as the diagonal holds.  A table of how far each
diagonal was covered keeps any stretch from being extended twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.common import map_batches, text_of
from landfall.llm.word_encoder import by_bytes

#: Least words of a run, and how often its period must fit in.
LEAST_WORDS = 24
LEAST_REPEATS = 3

FIELDS = (
    "n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Run(NamedTuple):
    """Words ``start`` to ``start + length`` of a text repeat every ``period`` words."""

    start: int
    length: int
    period: int


def period_classes(most: int) -> Iterator[tuple[int, int, int]]:
    """Classes of periods up to ``most``: the first and last period, and the length of windows that serves them all.

    A run overlaps its copy one period later by LEAST_WORDS - q and by (LEAST_REPEATS - 1) * q
    words at least.  A window no longer than that lies in both.  As it is no shorter than
    the period, it stands nowhere in between, so neighbouring places suffice as seeds.
    """
    overlap = lambda q: max(LEAST_WORDS - q, (LEAST_REPEATS - 1) * q)
    low = 1
    while low <= most:
        high, window = low, overlap(low)
        while high + 1 <= min(window, overlap(high + 1)):
            high += 1
            window = min(window, overlap(high))
        yield low, high, window
        low = high + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Windows:
    """Hashes of all windows of a sequence of numbers, each length made from two windows of half of it."""

    def __init__(self, words: np.ndarray):
        self.length, self.hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))

    def of(self, length: int) -> np.ndarray:
        """Hashes of the windows that start at each place; lengths must not fall from call to call."""
        while self.length * 2 <= length:
            self.hashes, self.length = self._joined(self.length), self.length * 2
        return self._joined(length - self.length) if length > self.length else self.hashes

    def _joined(self, step: int) -> np.ndarray:
        return _mixed(self.hashes[: len(self.hashes) - step] * np.uint64(3) + self.hashes[step:])


def _matching(words: np.ndarray, one: int, other: int, step: int, most: int) -> int:
    """How many words, up to ``most``, agree from two places on, forwards or backwards."""
    count, block = 0, 64
    while count < most:
        size = min(block, most - count)
        if step > 0:
            same = words[one + count : one + count + size] == words[other + count : other + count + size]
        else:
            same = (words[one - count - size + 1 : one - count + 1] == words[other - count - size + 1 : other - count + 1])[::-1]
        if not same.all():
            return count + int(same.argmin())
        count, block = count + size, block * 2
    return count


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[list[Run]]:
    """Runs of each document, by start and period; document n is ``words[bounds[n]:bounds[n + 1]]``."""
    found: list[list[Run]] = [[] for _ in bounds[1:]]
    sizes = np.diff(bounds)
    windows = Windows(words)
    document, salts = np.repeat(np.arange(len(sizes)), sizes), _mixed(np.arange(len(sizes), dtype=np.uint64))
    places = None
    for low, high, length in period_classes(int(sizes.max(initial=0)) // LEAST_REPEATS):
        hashes = windows.of(length) if length <= len(words) else salts[:0]
        # A window that stands again holds shorter ones that do, so only their places are looked at.
        at = np.arange(len(hashes)) if places is None else places[places < len(hashes)]
        at = at[(sizes[document[at]] >= max(LEAST_WORDS, LEAST_REPEATS * low)) & (at + length <= bounds[document[at] + 1])]
        order = at[np.argsort(hashes[at] ^ salts[document[at]], kind="stable")]
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (document[order[1:]] == document[order[:-1]])
        first, lag = order[:-1][same], np.diff(order)[same]
        places = np.unique(np.concatenate([first, order[1:][same]]))
        seeds = (lag >= low) & (lag <= high)
        first, lag = first[seeds], lag[seeds]
        # On each diagonal from left to right; a seed right after another lies in the same stretch.
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        fresh = np.ones(len(first), bool)
        fresh[1:] = (np.diff(first) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}
        for start, period in zip(first[fresh].tolist(), lag[fresh].tolist(), strict=True):
            if start < covered.get(period, -1):
                continue
            owner = document[start]
            begin, end = int(bounds[owner]), int(bounds[owner + 1])
            after = _matching(words, start, start + period, 1, end - start - period)
            before = _matching(words, start - 1, start + period - 1, -1, start - begin) if after else 0
            covered[period] = start + after
            size = before + after + period
            if size >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found[owner].append(Run(start - before - begin, size, period))
        if not len(places):
            break
    return [sorted(runs) if len(runs) < 2 else sorted(runs, key=lambda run: (run.start, run.period)) for runs in found]


def strongest(runs: list[Run]) -> Run | None:
    """The run that repeats its period most often, by exact ratio; of equal ones the first, then the shortest period."""
    best = None
    for run in runs:
        if best is None or run.length * best.period > best.length * run.period:
            best = run
    return best


def collapsed(words: list[str], runs: list[Run]) -> list[str]:
    """The words that no run repeats: each run keeps its first period, unless another run drops it."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts, which only ASCII white space parts, and where each text's words begin."""
    parts = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    words, ends = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(words, "")
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), counts[ends - ends[0]]


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its periodic runs and the digest of its text without them.

    Returns doc_id, n_runs, the strongest run as start, length, period and exponent_milli (NULL
    without runs), runs_sha256, collapsed_sha256 and runs.  A NULL text counts as
    empty and has no runs.  Texts are searched in batches of bounded size, one longer than that by itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in by_bytes(batch.column(1).to_pylist()):
                words, bounds = split_words(texts)
                coded = words.dictionary_encode().indices.to_numpy()
                rows = []
                for n, runs in enumerate(find_runs(coded, bounds)):
                    own = words[bounds[n] : bounds[n + 1]].to_pylist()
                    best = strongest(runs)
                    top = (*best, 1000 * best.length // best.period) if best else (None,) * 4
                    listed = _sha256("".join(f"{r.start},{r.length},{r.period}\n" for r in runs))
                    rows.append((len(runs), *top, listed, _sha256(" ".join(collapsed(own, runs))), [r._asdict() for r in runs]))
                kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(RUN)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "runs"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), *columns], names)
                row += len(texts)

    return map_batches(docs.select("doc_id", text_of().alias("text")), run, f"doc_id {kind}, {FIELDS}")
