"""SentencePiece encoding that keeps where every piece stands in the original bytes.

A text is normalised by the model's character map, longest prefix first, which
records the original character behind each normalised one.  Walking the pieces
along the normalised text then projects each to a span of original bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from landfall.llm.common import documents, map_batches, text_of
from landfall.llm.word_encoder import by_bytes

MODEL_FILE = "piece_bpe_32k.model"

#: Parts of texts that each worker keeps encoded.
MOST_PARTS = 400_000

#: What the normaliser writes for a space.
SPACE = "▁"

_SPACE_CUT = re.compile(rf"(?<=[^ {SPACE}]) (?!\Z)")

#: Token ids and the start and end bytes of the piece of each.
Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceEncoder:
    """Encodes texts with one model; parts between spaces are encoded once and kept."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Normalised characters in each piece; 0 if it spells a part of one.
        self._widths = np.array([0 if self.model.is_byte(i) or self.model.is_unknown(i) else len(piece) for i, piece in enumerate(pieces)])
        # A text may be cut at a space if the normaliser keeps every space as it is
        # and no piece has one after another character.
        self._cuts = self.model.normalize("a  b ") == f"{SPACE}a{SPACE}{SPACE}b{SPACE}" and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._forget()

    def _forget(self) -> None:
        """Start without parts: numbers by part, then by number its bytes, number of pieces and place of the first of them."""
        self._parts: dict[str, int] = {}
        self._sizes, self._counts, self._firsts = (np.zeros(0, np.int64) for _ in range(3))
        self._pieces = np.zeros((3, 0), np.int32)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids, start bytes and end bytes (as rows) of the pieces of all texts, and the number of pieces of each."""
        normals, origins = zip(*self.model.normalize(texts, with_offsets=True), strict=True)
        encoded = self.model.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64, len(texts))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, counts.sum())
        # Bytes before each original character, and so before each normalised one and the end of its text.
        before = _starts(_byte_sizes("".join(texts)))
        chars = _starts(np.fromiter(map(len, texts), np.int64, len(texts)))[:-1]
        lengths = np.fromiter(map(len, origins), np.int64, len(texts))
        at = before[np.fromiter(chain.from_iterable(origins), np.int64, lengths.sum()) + np.repeat(chars, lengths)] - np.repeat(before[chars], lengths)
        # Where each piece begins among the normalised characters.
        widths, own, first = self._widths[ids], _starts(lengths)[:-1], _starts(counts)
        passed = _starts(widths)
        place = passed[:-1] + np.repeat(own - passed[first[:-1]], counts)
        found = np.stack([ids, at[place], at[place + widths]]).astype(np.int32)
        for n in np.unique(np.repeat(np.arange(len(texts)), counts)[widths == 0]):
            span = slice(first[n], first[n + 1])
            found[1:, span] = self._spelled(encoded[n], widths[span].tolist(), normals[n], at[own[n] : own[n] + lengths[n]].tolist())
        return found, counts

    def _spelled(self, ids: list[int], widths: list[int], normal: str, at: list[int]) -> tuple[list[int], list[int]]:
        """Spans where some characters are spelled in bytes: each byte has its whole character's span."""
        starts, ends, place, rest = [], [], 0, 0
        for i, width in zip(ids, widths, strict=True):
            starts.append(at[place])
            ends.append(at[place + (width or 1)])
            if not width:
                rest = (rest or (len(normal[place].encode()) if self.model.is_byte(i) else 1)) - 1
                width = not rest
            place += width
        return starts, ends

    def _learn(self, parts: list[str]) -> None:
        pieces, counts = self.align(parts)
        self._parts.update(zip(parts, range(len(self._parts), len(self._parts) + len(parts)), strict=True))
        self._sizes = np.append(self._sizes, np.fromiter((len(part.encode()) for part in parts), np.int64, len(parts)))
        self._firsts = np.append(self._firsts, self._pieces.shape[1] + _starts(counts)[:-1])
        self._counts = np.append(self._counts, counts)
        self._pieces = np.append(self._pieces, pieces, axis=1)

    def encode(self, texts: list[str]) -> Iterator[Pieces]:
        """Pieces of whole texts, without begin and end ids."""
        if len(self._parts) > MOST_PARTS:
            self._forget()
        cut = [self._cut(text) for text in texts]
        new = list({part for parts in cut for part in parts} - self._parts.keys())
        if new:
            self._learn(new)
        for parts in cut:
            yield self._join(np.fromiter(map(self._parts.__getitem__, parts), np.int64, len(parts)))

    def _cut(self, text: str) -> list[str]:
        """Parts that are encoded alone; the space at a cut is the one that the normaliser puts before the next part."""
        if not self._cuts or not text:
            return [text]
        plain = "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " "
        return text.split(" ") if plain else _SPACE_CUT.split(text)

    def _join(self, parts: np.ndarray) -> Pieces:
        """The pieces of known parts, one after the other with a space between them."""
        counts = self._counts[parts]
        first = _starts(counts)
        ids, starts, ends = self._pieces[:, np.arange(first[-1]) + np.repeat(self._firsts[parts] - first[:-1], counts)]
        before = np.repeat(_starts(self._sizes[parts] + 1)[:-1], counts)
        starts, ends = starts + before, ends + before
        # The first piece of every later part also covers the space before it.
        starts[first[1:-1]] -= 1
        return ids, starts, ends


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of several neighbours of these sizes begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


def _byte_sizes(text: str) -> np.ndarray:
    """UTF-8 bytes of each character."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of the model file at ``path``; one per Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id with ids, starts and ends of every piece of its text, in original UTF-8 bytes.

    A NULL or empty text has no pieces; repeated rows and NULL ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            row = 0
            for texts in by_bytes(batch.column(1).to_pylist()):
                columns = [pa.array(part, pa.list_(pa.int32())) for part in zip(*encoder.encode(texts), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), *columns], ["doc_id", "ids", "starts", "ends"])
                row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), run, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def digest_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of each text's ids, with begin and end, and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256 and covered_bytes, how many
    original bytes the pieces' spans cover.  A NULL text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        model = encoder.model
        for batch in batches:
            rows = []
            for ids, starts, ends in chain.from_iterable(map(encoder.encode, by_bytes(batch.column(1).to_pylist()))):
                whole = np.concatenate([[model.bos_id()], ids, [model.eos_id()]]).astype("<u4")
                decoded = model.decode(whole.tolist())
                # Pieces stand in order, so a span covers what lies beyond the ends before it.
                reach = np.concatenate([[0], ends])
                covered = int(np.maximum(ends - np.maximum(starts, reach[:-1]), 0).sum())
                rows.append((len(whole), hashlib.sha256(whole).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), covered))
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint"
    return map_batches(docs.select("doc_id", text_of().alias("text")), run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the SentencePiece model in TOKENIZER_DIR."""
    return digest_pieces(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
