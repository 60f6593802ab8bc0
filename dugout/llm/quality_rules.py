"""Rule-based quality filter: how much of a text repeats itself.

Words are hashed, and rolling hashes of several n-gram lengths mark every
n-gram that occurs again in the same text.  A text is rejected when too many
of its characters lie in repeated n-grams or lines, when it is too short, or
when it is mostly symbols.  All of it is one pass over the rows: no shuffle,
and memory bounded by a chunk of texts (or one text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes that are not the first of a code point in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8
CHUNK_BYTES = 4_000_000


@dataclass(frozen=True)
class Limits:
    """A text is kept while it stays within all of these."""

    min_words: int = 20
    #: Largest percentage of words inside 8-word windows found twice or more.
    max_repeat_word_percent: int = 30
    #: Largest share of word characters in later copies of n-grams, by n.
    max_repeated: tuple[tuple[int, float], ...] = ((5, 0.15), (8, 0.12), (10, 0.10))
    #: Largest share of characters in lines equal to an earlier line.
    max_line_share: float = 0.20
    #: Most symbol characters per word.
    max_symbols_per_word: float = 0.30


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, line_share double, base_failed boolean, kept boolean"
)


def _windows(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-word windows occur at least twice in their text, and which of them are not the first.

    Both are flags by first word.  ``doc`` numbers each word's text; a window
    never crosses into the next text.
    """
    size = max(len(hashes) - n + 1, 0)
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if not size:
        return again, later
    rolled = doc[:size].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(n):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + size]
    rolled ^= rolled >> np.uint64(31)
    inside = np.flatnonzero(doc[:size] == doc[n - 1 :])
    order = inside[np.argsort(rolled[inside], kind="stable")]
    same = rolled[order[1:]] == rolled[order[:-1]]
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a flagged window."""
    edges = np.zeros(len(starts) + n + 1, np.int64)
    edges[: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges)[: len(starts)] > 0


def measure(texts: list[bytes], limits: Limits) -> dict[str, np.ndarray]:
    """The measures of each text; an empty text has no words and fails the word minimum."""
    words = [text.split() for text in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(texts))
    flat = [word for some in words for word in some]
    doc = np.repeat(np.arange(len(texts)), n_words)
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    chars = np.fromiter(map(len, flat), np.int64, len(flat))
    per_text = lambda values: np.bincount(doc, values, len(texts)) if len(doc) else np.zeros(len(texts))
    total = np.maximum(per_text(chars), 1)

    repeat_words = per_text(_covered(_windows(hashes, doc, WINDOW)[0], WINDOW)).astype(np.int64)
    repeated, excess = np.zeros(len(texts)), np.zeros(len(texts), bool)
    for n, most in limits.max_repeated:
        share = per_text(chars * _covered(_windows(hashes, doc, n)[1], n)) / total
        repeated, excess = np.maximum(repeated, share), excess | (share > most)

    dup_lines, line_share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for i, text in enumerate(texts):
        seen: set[bytes] = set()
        lost = 0
        for line in text.split(b"\n"):
            if line in seen:
                dup_lines[i] += 1
                lost += len(line)
            elif line.strip():
                seen.add(line)
        line_share[i] = lost / max(len(text), 1)

    count = lambda drop: np.fromiter((len(t.translate(None, drop)) for t in texts), np.int64, len(texts))
    n_symbols = np.fromiter(map(len, texts), np.int64, len(texts)) - count(SYMBOLS)
    failed = (n_words < limits.min_words) | (100 * repeat_words > limits.max_repeat_word_percent * n_words)
    bad = excess | (line_share > limits.max_line_share) | (n_symbols > limits.max_symbols_per_word * n_words)
    return {
        "n_words": n_words,
        "word_chars": count(WHITE_SPACE + CONTINUATION),
        "n_symbols": n_symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "repeated_share": repeated,
        "line_share": line_share,
        "base_failed": failed,
        "kept": ~failed & ~bad,
    }


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``most`` bytes together, at least one each, with the place of the first; null is empty."""
    start = size = 0
    for i, length in enumerate([*pc.binary_length(texts).to_pylist(), most]):
        size += length or 0
        if size >= most and start < len(texts):
            some = texts.slice(start, i + 1 - start)
            yield start, [t or b"" for t in some.to_pylist()]
            start, size = i + 1, 0


def with_quality(docs: DataFrame, limits: Limits = Limits(), text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with one struct column ``into`` of the measures and the verdict.

    Every column of ``docs`` stays as it is, so a column that shares a name
    with a measure does not clash (an own column ``into`` is replaced).
    A null text counts as empty and is rejected; repeated rows are judged alike.
    """
    kept = [c for c in docs.columns if c != into]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    place, schema = kept.index(text), T.StructType([packed.schema["row"], T.StructField("quality", T.StructType.fromDDL(MEASURES))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for start, texts in chunks(rows.field(place).cast(pa.binary())):
                found = measure(texts, limits)
                struct = pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found))
                yield pa.RecordBatch.from_arrays([rows.slice(start, len(texts)), struct], names=["row", "quality"])

    return packed.mapInArrow(judge, schema).select("row.*", F.col("quality").alias(into))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep-or-reject verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return with_quality(docs).select("doc_id", "quality.*")
