"""Token counts of whole texts for a byte-level BPE vocabulary, without encoding them.

The vocabulary is compiled into a deterministic transducer. It reads a piece of
text (what the vocabulary's split rule keeps together) byte by byte; its state
is the last tokens of the encodings of the piece so far, and every transition
carries the number of tokens that it adds. Two facts make this exact: a
sequence of tokens is the encoding of its bytes exactly if every two neighbours
are the encoding of theirs, and each beginning of a piece has one encoding. So
the encoding of a beginning ends in the one token that fits behind the encoding
of what precedes it. States and transitions are made when a text first needs
them.

A long text is cut into chunks anywhere. A chunk that holds a certain border of
two pieces is summed up as what precedes its first border, a number of tokens,
and what follows its last border; another one is just its text. Such summaries
compose associatively, so chunks are counted in parallel and combined per
document in order.

Null and empty texts have no tokens. Special tokens written out in a text count
as one token each, as the vocabulary's own library does by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
CHUNK_CHARS = 1 << 18

#: The split rule of byte-level BPE vocabularies of this family.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Between a character that is no white space and a white-space one, a piece always ends.
BORDER = regex.compile(r"(?<=\S)(?=\s)")
LAST_BORDER = regex.compile(r"(?r)(?<=\S)(?=\s)")
_CACHED_PIECES = 400_000
_CACHED_PAIRS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """The transducer of one vocabulary, with the counts of the pieces seen so far."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        letters = _byte_letters()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in described["model"]["merges"]]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        made = {a + b for a, b in self.rank}
        self.tokens = made | {bytes([b]) for b in range(256)}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.edges: tuple[dict, dict] = ({}, {})
        self.never = float("inf")
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.counts: dict[str, int] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """The encoding of a few tokens' bytes, by applying the merges in order of rank."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            joined, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    joined.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token while it is merged, newest first, each
        with the rank of the merge that ends it."""
        edges = self.edges[side].get(token)
        if edges is None:
            edges, part, until = [], token, float("inf")
            while part in self.parts:
                edges.append((part, until))
                until = self.rank[self.parts[part]]
                part = self.parts[part][side]
            edges.append((part, until))
            self.edges[side][token] = edges
        return edges

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether two tokens in a row, or one at a piece's start, are the encoding of their bytes.

        They are not if a merge across their border comes up while both of its
        sides stand there; of equal merges the leftmost goes first.
        """
        pair = (last, token)
        fits = self.fits.get(pair)
        if fits is None:
            if last:
                fits = self._follows(b"", token) and not any(
                    self.rank.get((a, b), self.never) < a_until and self.rank[a, b] <= b_until
                    for a, a_until in self._edge(last, 1) for b, b_until in self._edge(token, 0))
            else:
                fits = self._merged(token) == [token]
            self.fits[pair] = fits
        return fits

    def count_piece(self, data: bytes) -> int:
        """Run the transducer over a piece: per position, the last token and the count so far."""
        last: list[bytes] = [b""] * (len(data) + 1)
        count = [0] * (len(data) + 1)
        if len(self.fits) > _CACHED_PAIRS:
            self.fits.clear()
        for start in range(len(data)):
            for end in range(start + 1, len(data) + 1):
                token = data[start:end]
                if token not in self.beginnings:
                    break
                if token in self.tokens and self._follows(last[start], token):
                    last[end], count[end] = token, count[start] + 1
        return count[-1]

    def count(self, text: str) -> int:
        """The tokens of a text that ends where a piece ends."""
        counts, total = self.counts, 0
        for piece in PIECE.findall(text):
            n = counts.get(piece)
            if n is None:
                if len(counts) > _CACHED_PIECES:
                    counts.clear()
                n = self.count_piece(piece.encode("utf-8"))
                if len(piece) < 100:
                    counts[piece] = n
            total += n
        return total

    def count_text(self, text: str) -> int:
        """The tokens of a whole text; special tokens count as one and split it."""
        if self.split_special is None or not any(s in text for s in self.special):
            return self.count(text)
        parts = self.split_special.split(text)
        return len(parts) - 1 + sum(map(self.count, parts))


Summary = tuple[str] | tuple[str, int, str]


def summarise(counter: TokenCounter, chunk: str) -> Summary:
    """A chunk as (text before its first border, tokens, text after its last), or its text."""
    first = BORDER.search(chunk)
    if first is None:
        return (chunk,)
    last = LAST_BORDER.search(chunk).start()
    return chunk[: first.start()], counter.count_text(chunk[first.start() : last]), chunk[last:]


def compose(counter: TokenCounter, a: Summary, b: Summary) -> Summary:
    """The summary of two neighbouring stretches of text."""
    if len(a) == 1 and len(b) == 1:
        return summarise(counter, a[0] + b[0])
    if len(a) == 1:
        return a[0] + b[0], b[1], b[2]
    if len(b) == 1:
        return a[0], a[1], a[2] + b[0]
    return a[0], a[1] + counter.count_text(a[2] + b[0]) + b[1], b[2]


def count_tokens(counter: TokenCounter, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """The tokens of a text of any length, its chunks' summaries combined pairwise."""
    if len(text) <= chunk_chars:
        return counter.count_text(text)
    parts = [summarise(counter, text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
    while len(parts) > 1:
        parts = [compose(counter, *parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    whole = parts[0]
    return counter.count_text(whole[0]) + (whole[1] + counter.count_text(whole[2]) if len(whole) == 3 else 0)


@lru_cache(maxsize=1)
def _compiled(vocabulary: str) -> TokenCounter:
    """A worker compiles a vocabulary once."""
    return TokenCounter(vocabulary)


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) -> doc_id, n_bytes, n_tokens. ``tokenizer`` is the path of a
    byte-level BPE vocabulary in JSON; only the driver reads it."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _compiled(vocabulary.value)
        for batch in batches:
            batch["n_tokens"] = [count_tokens(counter, t) if t else 0 for t in batch.pop("text")]
            yield batch

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = with_token_counts(corpus_table(spark, tables_dir, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
