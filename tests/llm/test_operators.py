"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from array import array
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm import components, exact_copies, fingerprints, packing, pieces, pii, quality, secrets, shards, simhash, word_encoder
from landfall.llm.pieces import MODEL_FILE
from landfall.llm.token_counts import TOKENIZER_FILE

FOLDER = os.environ["TOKENIZER_DIR"]


def noise(letters: str, count: int, longest: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, longest))) for _ in range(count)]


def test_word_encoder_gives_the_tokenizers_ids():
    texts = noise("ab é.,'s1\n\t  世!", 3000, 40) + ["a <|endoftext|> b", "x<|endoftext|>y"]
    path = os.path.join(FOLDER, TOKENIZER_FILE)
    own = Tokenizer.from_file(path)
    expected = [array("I", own.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert [b"".join(parts) for parts in word_encoder.id_encoder(path).encode(texts)] == expected


def test_pieces_match_the_library_and_cover_the_text():
    path = os.path.join(FOLDER, MODEL_FILE)
    own, encoder = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path)
    texts = noise("ab é😀\n\t  世<s>▁", 3000, 40)
    for text, (ids, starts, ends) in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == own.encode(text)
        covered = {i for start, end in zip(starts, ends, strict=True) for i in range(start, end)}
        assert covered == set(range(len(text.encode())))


def test_near_links_connect_all_pairs_within_two_bits(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values)[:6]:
        # A crowd around one fingerprint, and a chain of steps of two bits.
        values |= {value ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)}
        for _ in range(8):
            value ^= 3 << draw.randrange(63)
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {row.node: row.root for row in components.connected_components(simhash.near_links(rows)).collect()}
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    assert {v: found.get(v, v) for v in signed} == {v: top(v) for v in signed}


def test_weighted_shards_move_few_keys(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    rows = shards.assign_shards(docs, [1.0, 1.0, 2.0]).toPandas()
    sizes = rows["shard"].value_counts()
    assert abs(sizes[2] / len(rows) - 0.5) < 0.02
    assert ((rows["grown_shard"] == rows["shard"]) | (rows["grown_shard"] == 3)).all()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("parts", [1, 40])
def test_packing_fills_sequences_and_cuts_few_documents(spark, parts):
    draw = random.Random(8)
    words = {i: draw.choice([0, draw.randint(1, 30), draw.randint(1, 3000), draw.randint(400, 900)]) for i in range(1500)}
    docs = spark.createDataFrame([(i, "word " * n) for i, n in words.items()], "doc_id long, text string").repartition(parts)
    path = os.path.join(FOLDER, TOKENIZER_FILE)
    rows = packing.pack(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    own = Tokenizer.from_file(path)
    cuts = 0
    for doc_id, own_rows in rows.sort_values("start").groupby("doc_id"):
        ids = own.encode("word " * words[doc_id], add_special_tokens=False).ids + [packing.END_ID]
        assert own_rows["start"].tolist() == [0, *np.cumsum(own_rows["length"])[:-1]] and own_rows["length"].sum() == len(ids)
        assert set(own_rows["doc_tokens"]) == {len(ids)}
        assert all(zlib.crc32(array("I", ids[s : s + n]).tobytes()) == c for s, n, c in zip(own_rows["start"], own_rows["length"], own_rows["ids_crc32"], strict=True))
        # Never the end token alone.
        assert own_rows["length"].iloc[-1] > 1 or len(ids) == 1
        cuts += len(own_rows) > len(ids) // packing.SEQUENCE_TOKENS + 2
    assert cuts < (0.01 if parts == 1 else 0.1) * len(words)
    padding = 0
    for _, sequence in rows.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        total = int(sequence["length"].sum())
        assert total <= packing.SEQUENCE_TOKENS
        padding += packing.SEQUENCE_TOKENS - total if total & (total - 1) else 0
    assert padding < 0.002 * rows["length"].sum()


@pytest.mark.parametrize("most_bits", [exact_copies.MOST_BITS, 1 << 15])
def test_copies_equal_brute_force(spark, monkeypatch, most_bits):
    monkeypatch.setattr(exact_copies, "MOST_BITS", most_bits)
    draw = random.Random(6)
    # Ids are text; many texts differ in white space alone.
    texts = [(f"d{draw.randrange(5000)}", "".join(draw.choices("ab \t\n\u00a0", k=draw.randint(0, 5)))) for _ in range(1500)] + [(f"u{i}", f"only {i}") for i in range(8000)]
    texts = list(dict(texts).items()) + [(None, "a" + " " * 9), (None, "a"), ("n", None)]
    flagged = []
    flag = exact_copies.flag_repeated
    monkeypatch.setattr(exact_copies, "flag_repeated", lambda *args: flagged.append(flag(*args)) or flagged[-1])
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    rows = exact_copies.mark_copies(docs).collect()
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i is None, i or "", i))
    expected = Counter()
    for key, members in groups.items():
        best = min(members)
        expected.update((i, best[3], len(members), (length, i) == (best[0], best[3]), hashlib.sha256(key.encode()).hexdigest()) for length, _, _, i in members)
    assert Counter(map(tuple, rows)) == expected
    assert (len(flagged) > 1) == (most_bits == 1 << 15)
    # Whatever the filter's size, most texts without a copy are known to have none.
    alone = sum(len(members) == 1 for members in groups.values())
    assert sum(part.filter("NOT repeated").count() for part in flagged) > 0.95 * alone
    kept = exact_copies.drop_copies(docs).collect()
    assert Counter(map(tuple, kept)) == Counter((min(m)[3], dict(texts)[min(m)[3]] if min(m)[3] else "a" + " " * 9) for m in groups.values())


def apart(one: str, other: str) -> float:
    """Share of paragraphs in common, by their definition."""
    a, b = (set(re.findall(r"[^\n]{1,128}", text)) for text in (one, other))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_sketches_recover_what_versions_have_apart(spark):
    draw = random.Random(5)
    lines = [f"line {i} {draw.random()}" for i in range(3000)]
    texts = ["\n".join(draw.sample(lines[:n], n // 2)) for n in (2, 10, 40, 200, 3000) for _ in range(4)] + ["", ""]
    rows = [(i, text, other) for i, (text, other) in enumerate(zip(texts, texts[1:] + texts[:1], strict=True))]
    for row in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, other string")).collect():
        _, text, other = rows[row.doc_id]
        assert row.near == pytest.approx(apart(text, other))
        assert (row.fingerprint == row.other_fingerprint) == (text == other)


def test_the_time_of_unlike_texts_grows_with_their_length(spark):
    lines = lambda name, n: "\n".join(f"{name} {i}" for i in range(n))

    def seconds(n: int) -> float:
        rows = spark.createDataFrame([(1, lines("a", n), lines("b", n))], "doc_id long, text string, other string")
        start = time.perf_counter()
        assert fingerprints.compare_versions(rows).first().near == 0
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(16_000) < 3.5 * seconds(8_000)


def test_digests_are_compared_should_every_sketch_fail(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PEEL_ROUNDS", 1)
    monkeypatch.setattr(fingerprints, "RETRIES", 1)
    one, other = ("\n".join(f"{i}" for i in range(*span)) for span in ((0, 300), (200, 400)))
    row = fingerprints.compare_versions(spark.createDataFrame([(1, one, other)], "doc_id long, text string, other string")).first()
    assert row.near == pytest.approx(apart(one, other))


def test_checksums_and_context_decide_on_personal_data(spark):
    # Numbers and addresses are made up; the card and account numbers are published test numbers.
    text = "😀 a@b.org 4111 1111 1111 1111 4111 1111 1111 1112, DE89 3704 0044 0532 0130 00; ssn 123-45-6789 " + "x" * 80 + " 123-45-6789"
    spans = pii.find_pii(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
    found = [(pii.KINDS[s.kind].name, text[s.start : s.end]) for s in spans]
    assert found == [("email", "a@b.org"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789")]


def personal(spark, texts: list[str]) -> list[list[str]]:
    rows = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [[texts[row.doc_id][s.start : s.end] for s in row.spans] for row in sorted(rows)]


def test_one_context_word_counts_for_a_whole_list(spark):
    # All numbers are made up.
    numbers = [f"{i}-45-6789" for i in range(123, 153)]
    people = "".join(f"\n{'some name and street ' * 4}| {number}" for number in numbers)
    texts = ["SSN: " + ", ".join(numbers), f"{numbers[0]} (SSN)", ", ".join(numbers) + " are SSNs", f"name | ssn\n{numbers[0]}{people}"]
    assert personal(spark, texts) == [numbers, numbers[:1], numbers, [numbers[0], *numbers]]
    far = "x" * 80
    assert personal(spark, [f"{numbers[0]} {far} ssn {far} {numbers[1]}", f"{numbers[0]}, {numbers[1]}", f"{numbers[0]} {far} {numbers[1]} ssn"]) == [[], [], numbers[1:2]]


def test_account_numbers_end_before_the_words_after_them(spark):
    # Published example numbers.
    es, at, gb, be = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32", "BE68539007547034"
    texts = [f"IBAN {es} BIC CAIXESBB", f"IBAN {at} BIC X", f"{es} {gb} {at} {be} {es}", f"REF AB12 {es} {be} EUR", f"AB12 3456 7890 {be[:-1]}5 BIC"]
    assert personal(spark, texts) == [[es], [at], [es, gb, at, be, es], [es, be], []]
    # The word counts after the number, though other words were tried as part of it.
    scores = pii.find_pii(spark.createDataFrame([(1, f"{es} BIC X account"), (2, f"{es} IBAN"), (3, es), (4, f"AB12 3456 7890 IBAN {es}")], "doc_id int, text string")).collect()
    assert [[s.score for s in row.spans] for row in sorted(scores)] == [[1.0], [1.0], [0.7], [1.0]]


def test_tagger_finds_secrets_that_no_pattern_does():
    draw = random.Random(1)
    secret = lambda: "".join(draw.choice("0123456789abcdefghijkLMNOPQ") for _ in range(30))  # made up
    lines = [f"some plain words here\nthe token = {secret()} is set\ncall 555-1234 on 2024-05-06" for _ in range(200)]
    windows = [window for line in lines for window in secrets._windows(line)]
    tagger = secrets.fit_tagger(windows)
    hidden = secret()
    text = f"plain words\ncredential = {hidden} and 555-1234"
    base, spans = secrets.all_spans(text, tagger, not tagger.skips_plain_lines())
    assert not base and [text[a:b] for a, _, b in spans] == [hidden]
    assert secrets.masked(text, spans) == f"plain words\ncredential = {secrets.MASK} and 555-1234"


def secretive(draw: random.Random) -> str:
    """A made-up text with plain lines, numbers that are no secrets, and up to two made-up secrets."""
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 9)))
    key = lambda letters, n: "".join(draw.choices(letters, k=n))
    upper, lower, both = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    numbers = lambda: draw.choice([f"Call {draw.randint(200, 999)}-{draw.randint(1000, 9999)} on 2024-05-06.", f"Order no: {draw.randint(10**6, 10**9)}", f"{word()} = {word()}", f"tokens: {word()} {word()}"])
    lines = [" ".join(word() for _ in range(9)) if draw.random() < 0.6 else numbers() for _ in range(6)]
    for _ in range(draw.randint(0, 2)):
        name = draw.choice(["password", "token", "api_key"])
        lines.insert(2, draw.choice([f'{name} = "{key(both, draw.randint(12, 40))}"', f"{name}: {key(lower, 40)}", f"{word()}_id = AKIA{key(upper, 16)}", f"{word()} {key(lower, 32)}"]))
    return "\n".join(lines)


@pytest.mark.parametrize("unknown,recall", [(0, 0.85), (1, 0.85), (2, 0.95)])
def test_tagger_finds_kinds_of_secrets_it_never_saw(unknown, recall):
    draw = random.Random(3)
    texts = [secretive(draw) for _ in range(2000)]
    windows = [window for text in texts[:1000] for window in secrets._windows(text, unknown) if window[0]]
    windows.sort(key=lambda window: not any(window[1]))
    tagger = secrets.fit_tagger(windows[: 2 * sum(any(tags) for _, tags in windows)])
    found = caught = tagged = right = 0
    for text in texts[1000:]:
        places = secrets.keyword_places(text)
        base = secrets.pattern_spans(text, places)
        spans = tagger.spans(text, True, places)
        meets = lambda a, b, others: any(a < end and start < b for start, _, end in others)
        for start, kind, end in base:
            if kind == unknown and not meets(start, end, [s for s in base if s[1] != unknown]):
                found += 1
                caught += meets(start, end, spans)
        tagged += len(spans)
        right += sum(meets(start, end, base) for start, _, end in spans)
    assert found > 50 and caught >= recall * found and right >= 0.98 * tagged


def test_fixed_patterns_equal_plain_expressions():
    draw = random.Random(12)
    pieces_of_text = ["password", "Token", "api_key", "apikey", "secret", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH1234", "0a1b2c3d4e5f", "x", "\n", "é", "İ", "/+-."]
    rules = [r"(?ia:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    for _ in range(5000):
        text = "".join(draw.choices(pieces_of_text, k=draw.randint(1, 14)))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(rules[0], text) if len(m[2]) >= 6]
        expected += [(m.start(), kind, m.end()) for kind, least in ((1, 20), (2, 24)) for m in re.finditer(rules[kind], text) if len(m[0]) >= least]
        assert sorted(secrets.pattern_spans(text)) == sorted(expected)


def test_viterbi_finds_the_best_of_all_tag_sequences():
    draw = np.random.default_rng(2)
    tagger = secrets.SecretTagger(draw.normal(size=(secrets.FEATURES, 3)), draw.normal(size=(3, 3)))
    rows = [[int(f) for f in draw.integers(secrets.FEATURES, size=3)] for _ in range(6)]

    def score(tags):
        return sum(tagger.emit[row, tag].sum() for row, tag in zip(rows, tags, strict=True)) + sum(tagger.step[a, b] for a, b in zip(tags, tags[1:]))

    every = [tags for tags in np.ndindex(*[3] * 6) if tags[0] != secrets.INSIDE]
    assert tuple(tagger.tag(rows)) == max(every, key=score)


def test_ranking_separates_held_out_documents():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    good = [" ".join(draw.choices(words, k=200)) + "." for _ in range(300)]
    bad = [" | ".join(draw.choices(words, k=50)).upper() for _ in range(60)]
    rows = np.array([quality.features(text.encode()) for text in good + bad])
    labels = np.arange(len(rows)) < len(good)
    learn = np.arange(len(rows)) % 5 != 0
    ranking = quality.fit_ranking(rows[learn], labels[learn])
    assert ((ranking.score(rows[~learn]) >= quality.GOOD_SCORE) == labels[~learn]).all()
