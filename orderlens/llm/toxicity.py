"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as toxic or not, from the word's spelling and the tag
before it. Labels exist for documents only, so the training words get theirs
from them: a word of a toxic document is toxic if its spelling, or a beginning
of it, occurs again and again in toxic documents and hardly ever in clean ones.
The forward-backward marginals of a document's words give its toxic spans and,
through a logistic fit, its score.

The chain restarts every ``PIECE`` words, so all pieces of a batch are computed
together; whole texts are tagged. A null or empty text gets the score of a text
without words. Labels are read only for the training sample, which is bounded by
``sample_docs``, ``sample_chars`` and ``sample_total``. Empty tables, or labels of one
kind only, give every text the same score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

SAMPLE_DOCS = 4_000
SAMPLE_CHARS = 20_000
SAMPLE_TOTAL = 8_000_000
PIECE = 64
TOXIC = 0.5

_FEATURES = 1 << 21
_BEGINNINGS = (3, 4, 5, 6, 7)
_ENDINGS = (3, 4)
_CACHED_WORDS = 200_000
_CHUNK_CHARS = 1 << 20
_PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-"


class Tagger(NamedTuple):
    """Weights of the field (toxic against clean) and of the document score."""

    spelling: np.ndarray
    bias: float
    transitions: np.ndarray
    document: np.ndarray


def _features(word: str) -> list[int]:
    """Hashes of the word, its beginnings and its endings; ``_FEATURES`` for those it is too short for."""
    word = word.lower().strip(_PUNCTUATION)
    parts = [f"{word}$", *(word[:n] if n < len(word) else None for n in _BEGINNINGS),
             *(f"-{word[-n:]}" if n < len(word) else None for n in _ENDINGS)]
    return [_FEATURES if p is None else crc32(p.encode("utf-8", "surrogatepass")) % _FEATURES for p in parts]


def marginals(emission: np.ndarray, transitions: np.ndarray,
              with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over rows of word scores (toxic against clean).

    Returns each word's probability of being toxic and, if asked for, the
    expected numbers of tag pairs. Padding words score minus infinity and so are
    clean.
    """
    rows, length = emission.shape
    toxic = np.exp(np.clip(emission, -30, 30)) * np.isfinite(emission)
    move = np.exp(transitions)
    ahead, behind = np.empty((length, rows, 2)), np.ones((length, rows, 2))
    state = np.stack([np.ones(rows), toxic[:, 0]], 1)
    ahead[0] = state / state.sum(1, keepdims=True)
    for t in range(1, length):
        state = ahead[t - 1] @ move
        state[:, 1] *= toxic[:, t]
        ahead[t] = state / state.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        state = behind[t + 1].copy()
        state[:, 1] *= toxic[:, t + 1]
        state = state @ move.T
        behind[t] = state / state.sum(1, keepdims=True)
    both = ahead * behind
    probability = both[:, :, 1] / both.sum(2)
    if not with_pairs:
        return probability.T, None
    follow = behind[1:].copy()
    follow[:, :, 1] *= toxic.T[1:]
    pairs = ahead[:-1, :, :, None] * move * follow[:, :, None, :]
    pairs = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1)) if length > 1 else np.zeros((2, 2))
    return probability.T, pairs


def _pieces(values: np.ndarray, fill: float) -> np.ndarray:
    """One document's words as rows of ``PIECE``, padded."""
    out = np.full(-(-max(1, len(values)) // PIECE) * PIECE, fill, dtype=np.asarray(values).dtype)
    out[: len(values)] = values
    return out.reshape(-1, PIECE)


def _document_features(probability: np.ndarray) -> list[float]:
    top = np.clip(probability.max(initial=0.0), 1e-6, 1 - 1e-6)
    return [1.0, np.log(top / (1 - top)), np.log1p(probability[probability >= TOXIC].sum())]


def _toxic_words(table: np.ndarray, docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Whether each word is spelt in a way that sets toxic documents apart.

    Occurrences count once for each word before them, so a passage copied into
    many documents counts once. If a spelling had nothing to do with toxicity,
    each occurrence would be in a toxic document with these documents' share of
    all occurrences; a spelling is telling if so many in a row are too unlikely
    for any of the spellings tried.
    """
    n_words = len(table)
    counts, total = [], []
    for label in (0, 1):
        pairs = [np.r_[n_words, doc[:-1]] * n_words + doc for doc, own in zip(docs, labels) if own == label and len(doc)]
        seen = np.bincount(np.unique(np.concatenate(pairs)) % n_words, minlength=n_words) if pairs else np.zeros(n_words)
        counts.append(np.bincount(table.ravel(), np.repeat(seen, table.shape[1]), _FEATURES + 1)[:-1])
        total.append(seen.sum())
    share = total[1] / max(1, sum(total))
    if not 0 < share < 1:
        return np.zeros(n_words, bool)
    least = np.log(0.01 / max(1, np.count_nonzero(counts[1]))) / np.log(share)
    telling = np.r_[(counts[1] >= least) & (counts[0] <= 0.02 * counts[1] * (1 - share) / share), False]
    return telling[table].any(1)


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.5) -> Tagger:
    """Fit the field to the words of labelled texts, then the score to its marginals.

    Without texts of both labels there is nothing to learn; then all texts get the same score.
    """
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.01) / (len(labels) + 1)
        return Tagger(np.zeros(_FEATURES + 1, np.float32), -4.0, np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0]))
    vocabulary: dict[str, int] = {}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in t.split()], dtype=int) for t in texts]
    width = 1 + len(_BEGINNINGS) + len(_ENDINGS)
    table = np.full((len(vocabulary) + 1, width), _FEATURES, dtype=np.int32)  # the last word is padding
    for i, word in enumerate(vocabulary):
        table[i] = _features(word)
    is_toxic = _toxic_words(table[:, : -len(_ENDINGS)], docs, labels)
    rows = [_pieces(doc, len(vocabulary)) for doc in docs]
    tags = [is_toxic[r] & bool(label) for r, label in zip(rows, labels)]
    all_rows, all_tags = np.concatenate(rows), np.concatenate(tags)
    spelling, squares = np.zeros(_FEATURES + 1), np.full(_FEATURES + 1, 1e-6)
    bias, transitions = -4.0, np.zeros((2, 2))
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(all_rows)), max(1, len(all_rows) // 4096)):
            row, tag = all_rows[part], all_tags[part]
            real = row < len(vocabulary)
            score = np.where(real, spelling[table].sum(1)[row] + bias, -np.inf)
            probability, pairs = marginals(score, transitions, with_pairs=True)
            miss = np.where(real, tag - probability, 0.0)
            per_word = np.bincount(row.ravel(), miss.ravel(), len(vocabulary) + 1)
            slope = np.bincount(table.ravel(), np.repeat(per_word, width), _FEATURES + 1) - 1e-3 * spelling
            squares += slope**2
            spelling += rate * slope / np.sqrt(squares)
            spelling[-1] = 0.0
            bias += rate * miss.sum() / max(1, real.sum())
            seen = np.bincount((2 * tag[:, :-1] + tag[:, 1:]).ravel(), minlength=4).reshape(2, 2)
            transitions += rate * (seen - pairs) / max(1, real.sum())
    tagger = Tagger(spelling.astype(np.float32), bias, transitions, np.zeros(3))
    inputs = np.array([_document_features(p) for p in _tag(tagger, texts, {})] or np.zeros((0, 3)))
    return tagger._replace(document=_logistic(inputs, labels))


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - p) - 0.1 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _tag(tagger: Tagger, texts: list[str], cache: dict[str, float]) -> Iterator[np.ndarray]:
    """Each text's word probabilities."""
    start = 0
    while start < len(texts):
        rows, counts, size, end = [], [], 0, start
        while end < len(texts) and (end == start or size + len(texts[end]) <= _CHUNK_CHARS):
            words = texts[end].split()
            if len(cache) > _CACHED_WORDS:
                cache.clear()
            for word in set(words).difference(cache):
                cache[word] = float(tagger.spelling[_features(word)].sum() + tagger.bias)
            rows.append(_pieces(np.fromiter(map(cache.__getitem__, words), float, len(words)), -np.inf))
            counts.append(len(words))
            size += len(texts[end])
            end += 1
        probability, _ = marginals(np.concatenate(rows), tagger.transitions)
        for part, n in zip(np.split(probability, np.cumsum([len(r) for r in rows])[:-1]), counts):
            yield part.ravel()[:n]
        start = end


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of toxic words as character offsets, end exclusive."""
    spans: list[dict] = []
    previous = -2
    for i, word in enumerate(re.finditer(r"\S+", text) if toxic.any() else ()):
        if toxic[i]:
            if previous == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            previous = i
    return spans


def _scored(tagger: Tagger, texts: pd.Series, cache: dict[str, float]) -> Iterator[tuple[float, np.ndarray]]:
    """Each text's score and word probabilities."""
    split = [" ".join(re.split(r"[\x1c-\x1f]", t)) if t else "" for t in texts]
    for probability in _tag(tagger, split, cache):
        linear = float(np.dot(tagger.document, _document_features(probability)))
        yield 1 / (1 + np.exp(-np.clip(linear, -30, 30))), probability


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, text) -> doc_id, score, spans: every text's toxicity from 0 to 1 and its toxic spans."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for batch in batches:
            scored = [(s, _spans(text or "", p >= TOXIC)) for text, (s, p) in zip(batch["text"], _scored(tagger, batch["text"], cache))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in scored], "spans": [spans for _, spans in scored]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS,
             sample_total: int = SAMPLE_TOTAL) -> Tagger:
    """Train on at most ``sample_docs`` labelled documents, half of them toxic if there are so
    many, none longer than ``sample_chars`` characters, all together no longer than
    ``sample_total``, and none held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    short = docs.where(F.length("text").between(1, sample_chars))
    candidates = stored(short.select("doc_id", F.length("text").alias("n_chars")).join(usable, "doc_id"))
    drawn = F.xxhash64("doc_id", F.lit(5))
    halves = reduce(DataFrame.unionByName, [
        candidates.where(F.col("toxic") == label).orderBy(drawn, "doc_id").limit(sample_docs // 2) for label in (0, 1)])
    so_far = F.sum("n_chars").over(Window.partitionBy("toxic").orderBy(drawn, "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    sample = halves.withColumn("so_far", so_far).where(F.col("so_far") <= sample_total // 2).select("doc_id", "toxic")
    rows = short.select("doc_id", "text").join(F.broadcast(stored(sample)), "doc_id").orderBy("doc_id").collect()
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=float))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC``, with their own columns. Each row is judged by its own text."""
    tagger = train_on(docs, labels)

    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, float] = {}
        for texts in parts:
            yield pd.Series([score for score, _ in _scored(tagger, texts, cache)], dtype="float64")

    return docs.where(F.pandas_udf(scores, "double")("text") < TOXIC)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with its toxic spans."""
    docs = corpus_table(spark, tables_dir, "documents")
    scores = score_documents(docs, train_on(docs, corpus_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")
