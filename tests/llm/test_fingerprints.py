"""Fingerprints against entropies and features worked out string by string."""

import random
from collections import Counter

import numpy as np

from orderlens.llm import fingerprints as fp

PICK = random.Random(3)
WORDS = ["".join(PICK.choices("abcdefghijklmnoprstuvé", k=PICK.randint(2, 9))) for _ in range(3000)]


def _text(n):
    return " ".join(PICK.choices(WORDS, k=n))


def _level(string: bytes) -> int:
    total = sum(round(c * np.log2(c) * fp._SCALE) for c in Counter(string).values())
    return 1000 - 1000 * total // int(fp._TERMS[-1])


def test_entropy_of_every_string():
    data = (_text(60) + "aaaaaaaaaaaaaaaaaaaaaaa" + _text(5)).encode()
    want = [_level(data[i : i + fp.WINDOW]) for i in range(len(data) - fp.WINDOW + 1)]
    assert fp.entropy_levels(np.frombuffer(data, np.uint8)).tolist() == want


def test_features_are_the_rarest_neighbours_however_texts_are_joined(monkeypatch):
    ranks = np.random.default_rng(1).permutation(fp.LEVELS + 1)
    texts = [_text(n).encode() for n in (30, 900, 60, 2500)]
    want = []
    for row, text in enumerate(texts):
        order = [(ranks[_level(text[i : i + fp.WINDOW])], i) for i in range(len(text) - fp.WINDOW + 1)]
        wins = Counter(min(order[max(0, i) : i + fp.NEIGHBOURS])[1] for i in range(1 - fp.NEIGHBOURS, len(order)))
        want += [(row, text[i : i + fp.WINDOW]) for i, n in sorted(wins.items()) if n >= fp.LEAST_WINS]
    hashes = [fp._hashes(np.frombuffer(s, np.uint8), np.array([0]), fp.WINDOW)[0] for _, s in want]
    for piece in (1 << 18, 1000, 37):
        monkeypatch.setattr(fp, "_PIECE_BYTES", piece)
        rows, found = (np.concatenate(v) for v in zip(*fp._rare_strings(texts, ranks)))
        assert rows.tolist() == [r for r, _ in want] and found.tolist() == hashes


def test_likeness(spark):
    texts = [_text(n) for n in (5, 40, 400, 5000)]
    rows = [(i, t, t[: 2 * len(t) // 3] + _text(5000)[: len(t) - 2 * len(t) // 3], _text(n)) for i, (t, n) in enumerate(zip(texts, (5, 40, 400, 5000)))]
    df = spark.createDataFrame(rows, "id long, text string, edited string, other string")
    ranks = fp.entropy_ranks(df)
    prints = df.select("id", *[fp.fingerprint_column(c, ranks).alias(c) for c in ("text", "edited", "other")])
    for row in prints.select("id", fp.likeness_column("text", "edited").alias("near"), fp.likeness_column("text", "other").alias("far"),
                             fp.likeness_column("text", "text").alias("same")).collect():
        assert row["same"] == 1 and row["near"] > 0.5 > 0.4 > row["far"], row


def test_odd_texts(spark):
    odd = [None, "", "a", "ab", "aaaa" * 100, "\x00" * 300, "é" * 70, "\U0001f600"]
    ranks = fp.entropy_ranks(spark.createDataFrame([], "text string"))
    prints = fp.fingerprints(odd, ranks)
    assert prints[0] == prints[1] == "" and all(prints[2:]) and len(set(prints)) == len(odd) - 1
    assert prints == [fp.fingerprints([t], ranks)[0] for t in odd]
    assert fp.likeness("", "") == 1 and fp.likeness("", prints[2]) == 0
