"""Fingerprints of documents from their least probable strings.

Every string of ``WINDOW`` bytes of a text has an entropy. How rare that entropy is
among all strings of the corpus ranks the string. A string that is the rarest of many
neighbourhoods becomes a feature, and features are put into Bloom filters in text
order; a full filter is followed by the next. The chain of filters is the
fingerprint, a few percent of the text's size. Two fingerprints are as alike as their
filters overlap beyond what chance gives.

Equal texts have equal fingerprints if made with the same ranks. Texts below
``SHORT_TEXT`` bytes have few such strings, so all their strings of ``SHORT_WINDOW``
bytes are features too; a still shorter text is one feature. Null and empty texts have an empty fingerprint, which is like
another empty one and like no other. Texts of any length are read whole. Without any
texts, all entropies are equally rare.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import mix

WINDOW = 16
SHORT_TEXT = 128
SHORT_WINDOW = 3
#: Neighbouring strings among which the rarest is sought, and in how many such
#: neighbourhoods a feature must be the rarest.
NEIGHBOURS = 64
LEAST_WINS = 16
#: Bits of a filter, bits set by a feature, and features of a full filter.
FILTER_BITS = 2048
HASHES = 5
FILTER_FEATURES = 160
#: Entropies are told apart in steps of this part of the greatest one.
LEVELS = 1000

_PIECE_BYTES = 1 << 18
_TEXTS_AT_ONCE = 500
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(WINDOW)], np.uint64)
_CODES = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
#: n * log2(n) in fixed point, so that sums do not depend on where a text stands in a batch.
_SCALE = 1 << 20
_TERMS = np.array([0] + [round(n * np.log2(n) * _SCALE) for n in range(1, WINDOW + 1)])
_GAIN = np.diff(_TERMS, prepend=0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy, from 0 to ``LEVELS``, of each string of ``WINDOW`` bytes.

    Moving on by one byte changes the sum of n * log2(n) over the string's byte counts
    in two places: the count of the byte that leaves and that of the byte that enters.
    """
    n = len(data) - WINDOW + 1
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[:-k] == data[k:]).view(np.uint8)
        ahead[:-k] += same
        behind[k:] += same
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    sums = np.empty(n, np.int64)
    sums[0] = first
    np.cumsum(_GAIN[behind[WINDOW:]] - _GAIN[ahead[: n - 1]], out=sums[1:])
    sums[1:] += first
    return LEVELS - LEVELS * sums // _TERMS[WINDOW]


class Joined(NamedTuple):
    """Texts joined for work on many at once, with gaps as wide as a neighbourhood."""

    data: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    #: Whether a string of one text starts here, and whether it is judged here.
    whole: np.ndarray
    judged: np.ndarray


def _as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _marked(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:-1]) > 0


def _joined(texts: list[bytes]) -> Iterator[Joined]:
    """Join texts of at least ``WINDOW`` bytes. A long one comes in pieces that overlap by a
    neighbourhood on both sides; each of its strings is judged in one piece."""
    gap, group, size = bytes(NEIGHBOURS), [], 0

    def join() -> Joined:
        data = np.frombuffer(gap + b"".join(piece + gap for _, _, _, piece in group), np.uint8)
        rows, first, last, lengths = (np.array(v) for v in zip(*((r, f, e, len(p)) for r, f, e, p in group)))
        begins = NEIGHBOURS + np.cumsum(lengths + NEIGHBOURS) - lengths - NEIGHBOURS
        n = len(data) - WINDOW + 1
        return Joined(data, rows, begins, _marked(n, begins, begins + lengths - WINDOW + 1), _marked(n, begins + first, begins + last))

    for row, text in enumerate(texts):
        for start in range(0, len(text) - WINDOW + 1, _PIECE_BYTES):
            end = min(start + _PIECE_BYTES, len(text) - WINDOW + 1)
            begin = max(0, start - NEIGHBOURS + 1)
            piece = text[begin : end + NEIGHBOURS + WINDOW - 2]
            group.append((row, start - begin, end - begin, piece))
            size += len(piece)
            if size >= _PIECE_BYTES:
                yield join()
                group, size = [], 0
    if group:
        yield join()


def entropy_ranks(texts: DataFrame, column: str = "text") -> np.ndarray:
    """The rank of each entropy level by its number of strings in the whole column, the rarest first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for joined in _joined([_as_bytes(text) for text in batch[column]]):
                total += np.bincount(entropy_levels(joined.data)[joined.judged], minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "n": total})[total > 0]

    found = np.zeros(LEVELS + 1, np.int64)
    for row in texts.select(column).mapInPandas(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        found[row["level"]] = row["n"]
    return np.argsort(np.argsort(found, kind="stable"), kind="stable")


def _hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    strings = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    return mix((_CODES[strings] * _POWERS[:size]).sum(1, dtype=np.uint64))


def _rare_strings(texts: list[bytes], ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Strings that are the rarest of enough neighbourhoods: numbers of the texts and hashes, in text order."""
    for joined in _joined(texts):
        place = np.arange(len(joined.whole))
        order = np.where(joined.whole, (ranks[entropy_levels(joined.data)] << 40) + place, np.int64(1) << 60)
        for step in (1 << k for k in range(NEIGHBOURS.bit_length() - 1)):
            order = np.minimum(order[:-step], order[step:])
        first = np.flatnonzero(np.diff(order, prepend=-1))
        wins = np.diff(first, append=len(order))
        rarest = order[first][(wins >= LEAST_WINS) & (order[first] < 1 << 60)] & (1 << 40) - 1
        rarest = rarest[joined.judged[rarest]]
        yield joined.rows[np.searchsorted(joined.begins, rarest, "right") - 1], _hashes(joined.data, rarest, WINDOW)


def _short_features(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.ljust(SHORT_WINDOW, b"\0"), np.uint8) if text else np.zeros(0, np.uint8)
    return _hashes(data, np.arange(len(data) - SHORT_WINDOW + 1), SHORT_WINDOW) if text else np.zeros(0, np.uint64)


def fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text: its filters one after the other, in base 64."""
    return [made for at in range(0, len(texts), _TEXTS_AT_ONCE) for made in _fingerprints(texts[at : at + _TEXTS_AT_ONCE], ranks)]


def _fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    encoded = [_as_bytes(text) for text in texts]
    short = [(row, _short_features(text)) for row, text in enumerate(encoded) if len(text) < SHORT_TEXT]
    found = [(np.full(len(features), row), features) for row, features in short]
    found += _rare_strings(encoded, ranks)
    owner, feature = (np.concatenate([np.zeros(0, kind)] + [f[k] for f in found]) for k, kind in ((0, np.int64), (1, np.uint64)))
    # Each feature of a text counts once, where it comes first.
    order = np.lexsort((np.arange(len(owner)), feature, owner))
    again = (np.diff(owner[order], prepend=-1) == 0) & (np.diff(feature[order], prepend=np.uint64(0)) == 0)
    kept = np.sort(order[~again])
    kept = kept[np.argsort(owner[kept], kind="stable")]
    owner, feature = owner[kept], feature[kept]
    per_text = np.bincount(owner, minlength=len(texts))
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    chains = -(-per_text // FILTER_FEATURES)
    ends = np.cumsum(chains)
    in_filter = (ends - chains)[owner] + nth // FILTER_FEATURES
    bits = np.zeros((chains.sum(), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[in_filter, (feature >> np.uint64(12 * k)).astype(np.int64) % FILTER_BITS] = True
    filters = np.packbits(bits, axis=1)
    return [b64encode(filters[end - n : end].tobytes()).decode() for n, end in zip(chains, ends)]


def likeness(one: str, other: str) -> float:
    """How far the filters of the shorter fingerprint overlap with their best match in the other, from 0 to 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((np.frombuffer(b64decode(f), np.uint64).reshape(-1, FILTER_BITS // 64) for f in (one, other)), key=len)
    sizes = np.bitwise_count(many).sum(1, dtype=np.int64)
    total = weight = 0.0
    for row in few:
        size = int(np.bitwise_count(row).sum())
        shared, most = np.bitwise_count(many & row).sum(1, dtype=np.int64), np.minimum(sizes, size)
        chance = sizes * size / FILTER_BITS
        total += size * np.clip((shared - chance) / (most - chance), 0, 1).max()
        weight += size
    return float(total / weight)


def fingerprint_column(text: str | Column, ranks: np.ndarray) -> Column:
    """A column of the fingerprints of a column of texts."""
    return F.pandas_udf(lambda texts: pd.Series(fingerprints(texts.tolist(), ranks)), "string")(text)


def likeness_column(one: str | Column, other: str | Column) -> Column:
    """A column of the likeness, from 0 to 1, of two columns of fingerprints."""
    return F.pandas_udf(lambda a, b: pd.Series(map(likeness, a, b), dtype="float64"), "double")(one, other)
