"""Exact encoding of long texts by their distinct words.

Byte-level BPE splits a text before merging, and always between a character that
is no white space and a space followed by another such character.  A text may
therefore be cut there and its parts encoded alone.  Words repeat, so each
distinct part is encoded once and kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Generic, TypeVar

import tiktoken
from tokenizers import Tokenizer

T = TypeVar("T")

#: Parts kept by each worker, and characters of texts encoded together.
MOST_PARTS = 400_000
BATCH_BYTES = 1 << 20

#: Longest part, in characters, that is encoded as a word; longer ones, and those that
#: may hold a special token, go through the tokenizer itself.
SHORT_PART = 100

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def by_bytes(parts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The parts in batches of about ``most`` characters; a longer part has a batch of its own."""
    batch: list[str] = []
    size = 0
    for part in parts:
        if batch and size + len(part) > most:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += len(part)
    if batch:
        yield batch


def _same_merges(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's own vocabulary in a library that encodes single words three times as fast.

    Byte-level vocabularies write a byte that is no visible character as one from 256
    on; their ids follow the order of merges, so they serve as ranks.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (byte for byte in range(256) if byte not in visible)
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordEncoder(Generic[T]):
    """What ``value`` makes of the token ids of every part of a text."""

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], T]) -> None:
        self._tokenizer, self._value = tokenizer, value
        self._short = _same_merges(tokenizer)
        self._first: dict[str, T] = {}
        # Parts after the first, without the space before them; None where the cut at that space is not safe.
        self._later: dict[str, T | None] = {"": None}

    def _encode(self, parts: Iterable[str]) -> Iterator[T]:
        for part in parts:
            if len(part) <= SHORT_PART and "<" not in part:
                yield self._value(self._short.encode_ordinary(part))
            else:
                yield self._value(self._tokenizer.encode(part, add_special_tokens=False).ids)

    def _learn(self, known: dict, parts: set[str], before: str) -> None:
        new = list(parts - known.keys())
        if len(known) + len(new) > MOST_PARTS:
            known.clear()
            new = list(parts)
        safe = [p for p in new if not before or p and not p[0].isspace() and not p[-1].isspace()]
        known.update(dict.fromkeys(new))
        known.update(zip(safe, self._encode(before + p for p in safe), strict=True))

    def encode(self, texts: list[str]) -> Iterator[list[T]]:
        """For each text, the values of its parts in order."""
        split = [text.split(" ") for text in texts]
        self._learn(self._first, {words[0] for words in split}, "")
        self._learn(self._later, {word for words in split for word in words[1:]}, " ")
        for text, words in zip(texts, split, strict=True):
            values = [self._first[words[0]], *map(self._later.__getitem__, words[1:])]
            if None in values or words[0][-1:].isspace():
                values = list(self._encode(_SAFE_CUT.split(text))) if text else []
            yield values


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    # Each Spark task has a core of its own; more threads only compete for it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def length_encoder(path: str) -> WordEncoder[int]:
    """Numbers of tokens by the tokenizer file at ``path``; one per Python worker."""
    return WordEncoder(_tokenizer(path), len)


@lru_cache(maxsize=2)
def id_encoder(path: str) -> WordEncoder[bytes]:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return WordEncoder(_tokenizer(path), lambda ids: array("I", ids).tobytes())
