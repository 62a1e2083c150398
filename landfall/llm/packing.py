"""Harmonic packing of tokenized documents into training sequences of fixed length.

Lengths fall into classes of reciprocal capacity: a document that fits a sequence k
times, but not k + 1 times, belongs to class k, and a sequence of that class takes k of
them.  Workers fill their sequences without knowing of each other.  The gap such a
sequence keeps is filled by the head of the next document, whose rest then goes to its
own class, so that most documents stay whole and others are cut once.  What a worker
has left at its end is cut to full sequences and powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.common import documents, map_batches, text_of
from landfall.llm.token_counts import TOKENIZER_FILE
from landfall.llm.word_encoder import by_bytes, id_encoder

SEQUENCE_TOKENS = 2048

#: Token that ends every document.
END_ID = 1

#: Pieces handed to Spark together.
PIECES_PER_BATCH = 20_000

FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of a document, whose ids take four bytes each."""

    doc_id: Any
    ids: memoryview
    start: int
    end: int

    def __len__(self) -> int:
        return self.end - self.start

    def head(self, tokens: int) -> Piece:
        """The first tokens, which this piece loses."""
        taken = Piece(self.doc_id, self.ids, self.start, self.start + tokens)
        self.start += tokens
        return taken


@dataclass
class Sequence:
    pieces: list[Piece] = field(default_factory=list)
    free: int = SEQUENCE_TOKENS

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece)

    def fill(self, piece: Piece) -> None:
        """Take as much of a piece as fits, but never leave its last token, which ends the document, alone."""
        tokens = min(self.free, len(piece))
        self.add(piece.head(tokens - (len(piece) - tokens == 1)))


class Packer:
    """Fills sequences with the documents of one worker; ``done`` holds those that are full."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        self.classes: dict[int, Sequence] = {}
        self.gaps: list[Sequence] = []
        self.done: list[Sequence] = []

    def add(self, piece: Piece) -> None:
        """Fill a gap that is waiting, then full sequences, and put the rest into its class."""
        while self.gaps and len(piece):
            gap = self.gaps[-1]
            whole = len(piece) <= gap.free
            gap.fill(piece)
            # A single token that stays free is not worth another cut.
            if gap.free <= 1:
                self.done.append(self.gaps.pop())
            if not whole:
                break
        while len(piece) >= self.capacity:
            self.done.append(Sequence(free=self.capacity))
            self.done[-1].fill(piece)
        if not len(piece):
            return
        number = self.capacity // len(piece)
        sequence = self.classes.setdefault(number, Sequence(free=self.capacity))
        sequence.add(piece)
        if len(sequence.pieces) == number:
            (self.gaps if sequence.free > 1 else self.done).append(self.classes.pop(number))

    def finish(self) -> None:
        """Cut what is left to full sequences and one sequence for every 1 bit of the rest, the smallest first."""
        left = deque(piece for sequence in (*self.gaps, *self.classes.values()) for piece in sequence.pieces)
        total = sum(map(len, left))
        bits = [1 << n for n in range(self.capacity.bit_length() - 1) if total >> n & 1]
        for size in (*bits, *[self.capacity] * (total // self.capacity)):
            sequence = Sequence(free=size)
            while sequence.free:
                # A piece one token too long would leave that token alone; another one goes first.
                for _ in range(len(left)):
                    if len(left[0]) != sequence.free + 1:
                        break
                    left.rotate(-1)
                sequence.add(left[0].head(min(sequence.free, len(left[0]))))
                if not len(left[0]):
                    left.popleft()
            self.done.append(sequence)
        self.gaps, self.classes = [], {}


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every text, with an end token, into sequences of at most ``capacity`` tokens (a power of two).

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset in the sequence.  A NULL or empty text has its end token
    only.  Repeated rows are packed once each; a NULL doc_id is packed like any other.
    Each task packs its own documents, so nothing is shuffled.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = id_encoder(tokenizer_path), END_ID.to_bytes(4, "little")
        packer, number, rows = Packer(capacity), TaskContext.get().partitionId() << 36, []
        doc_type = None

        def full() -> Iterator[tuple]:
            nonlocal number
            for sequence in packer.done:
                offset = 0
                for piece in sequence.pieces:
                    yield piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids[4 * piece.start : 4 * piece.end]), len(piece.ids) // 4, number, offset
                    offset += len(piece)
                number += 1
            packer.done = []

        def batch() -> pa.RecordBatch:
            doc_ids, *columns = zip(*rows, strict=True)
            arrays = [pa.array(doc_ids, doc_type), *(pa.array(column, pa.int64()) for column in columns)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", *FIELDS])

        for texts in batches:
            doc_type, doc_ids = texts.column(0).type, iter(texts.column(0).to_pylist())
            for some in by_bytes(texts.column(1).to_pylist()):
                for parts in encoder.encode(some):
                    ids = memoryview(b"".join([*parts, end]))
                    packer.add(Piece(next(doc_ids), ids, 0, len(ids) // 4))
                rows += full()
                if len(rows) >= PIECES_PER_BATCH:
                    yield batch()
        packer.finish()
        rows += full()
        if rows:
            yield batch()

    return map_batches(docs.select("doc_id", text_of().alias("text")), run, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in FIELDS))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, by the byte-level tokenizer in TOKENIZER_DIR."""
    return pack(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
