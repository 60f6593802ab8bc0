"""Score texts with a language model: context-tree weighting over bytes.

The model codes a text word by word and a word byte by byte.  Two kinds of
contexts predict a byte.  The classes (letters, digits, other kinds) of up to
three bytes before it in the word form a tree, in which a byte counts as eight
binary choices.  Each node holds a Krichevsky-Trofimov estimate, and a node's
probability is the even mix of its own estimate and the product of its
children's.  That weights all depths by how well they fit the corpus, with
nothing to tune.  Then every beginning of a learnt word, rare or frequent, has
a node of its own: it counts which bytes followed, and one more occurrence is
shared out as the tree expects.  So the model grows with the corpus.

Learning needs each distinct word once, with its count.  Words are dealt out by
ranges of their order, so that nearly all words with a common beginning meet in
one task; the few beginnings that reach over the end of a range are added up
apart.  Scoring looks words up instead of going through their bytes again: the
frequent ones, whose number is bounded by the share of the corpus that each
must have, in every task, and all others through a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import fresh_location
from dugout.sources.tables import read_table

DEPTH, CLASSES = 3, 32
CONTEXTS = CLASSES**DEPTH
#: Bytes of distinct words in one range, about.
RANGE = 2**20
#: A word counts as frequent when it makes up at least this share of the learnt tokens, so there are at most 2**18.
FREQUENT = 2.0**-18
#: Distinct words that a task gathers before it hands on their counts.
GATHERED = 400_000
#: Added to every word's count in the plain word model.
SMOOTHING = 0.1
#: The end of a text is the empty word.
END = b""


def _classes() -> np.ndarray:
    """The class of each byte: the letters, then blank, digits, other ASCII, and three kinds of UTF-8 bytes."""
    classes = np.full(256, 28)
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[ord(" ")] = 26
    classes[ord("0") : ord("9") + 1] = 27
    classes[0xC0:], classes[0x80:0xA0], classes[0xA0:0xC0] = 29, 30, 31
    return classes


CLASS = _classes()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def choices_in(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the words and the blank after each: its cell in the tree's table (context, then byte) and a hash of the word so far; then where each word starts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b"".join(b"   " + word + b" " for word in words), np.uint8)
    classes, coded = CLASS[data], np.ones(len(data), bool)
    padded = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    for k in range(DEPTH):
        coded[padded + k] = False
    at = np.flatnonzero(coded)
    context = sum(classes[at - k - 1] * CLASSES**k for k in range(DEPTH))
    starts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(initial=0), _BASE))
    terms = (data[at] + np.uint64(1)) * powers[np.arange(len(at)) - np.repeat(starts, sizes)]
    before = np.cumsum(terms) - terms
    return context * 256 + data[at], before - np.repeat(before[starts], sizes), starts


def _totals(begun: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of all beginnings, how often words with each occur, and the place of each byte's beginning among them."""
    found, which = np.unique(begun, return_inverse=True)
    return found, np.bincount(which, np.repeat(counts, np.diff(np.append(starts, len(begun)))), len(found)), which


def beginnings_at_ends(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The beginnings that a range of words can share with other ranges, those of its first and last word, and how often each occurs in it."""
    _, begun, starts = choices_in(words)
    found, total, _ = _totals(begun, starts, counts)
    at = np.searchsorted(found, np.unique(choices_in([min(words), max(words)])[1]))
    return found[at], total[at]


def word_logs(words: list[bytes], counts: np.ndarray, table: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of each of a range's distinct words, which occurred ``counts`` times where the model learnt.

    ``shared`` has the beginnings that occur in several ranges, and how often
    they occur in all.
    """
    cells, begun, starts = choices_in(words)
    found, total, which = _totals(begun, starts, counts)
    _, here, there = np.intersect1d(found, shared[0], assume_unique=True, return_indices=True)
    total[here] = shared[1][there]
    before = total[which]
    after = np.append(before[1:], 0)
    after[np.append(starts[1:], len(cells)) - 1] = counts
    return np.add.reduceat(np.log10((after + 10.0 ** table[cells].astype(float)) / (before + 1)), starts)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series eight above x, and down again."""
    below = np.ones_like(x)
    for k in range(8):
        below *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


def _choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of a byte's 255 binary choices went to 0 and to 1; the first choice comes first."""
    zeros, ones = [], []
    while counts.shape[-1] > 1:
        zeros.append(counts[..., 0::2])
        ones.append(counts[..., 1::2])
        counts = zeros[-1] + ones[-1]
    return np.concatenate(zeros[::-1], -1), np.concatenate(ones[::-1], -1)


def _estimate(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Krichevsky-Trofimov: the log probability of all choices so far, and the probability that the next is 1."""
    zeros, ones = _choices(counts)
    seen = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return seen, (ones + 0.5) / (zeros + ones + 1)


def _mixed(own: np.ndarray, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's log probability, and the weight of its own estimate in it."""
    both = np.logaddexp(own, children) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def _summed(values: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Rows of ``values`` added up by node."""
    out = np.zeros((nodes, values.shape[1]))
    np.add.at(out, node, values)
    return out


def weighted_model(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte in each context of the tree, from how often cells occurred.

    Goes through the tree one latest byte class at a time, so memory stays
    at a few times the table's 32 MB.
    """
    table = np.zeros(CONTEXTS * 256, np.float32)
    table[cells] = counts
    table = table.reshape(-1, 256)
    root, root_next = _estimate(table.sum(0, dtype=float))

    def branch(latest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log probability below one latest byte class, its rows of the table, and each row's mixed chance of a 1."""
        rows = np.arange(latest, CONTEXTS, CLASSES)  # the latest byte's class is the last digit
        place = node = rows // CLASSES
        part = table[rows].astype(float)
        seen, chance = _estimate(part)
        for nodes in (CLASSES, 1):
            part, seen = _summed(part, node % nodes, nodes), _summed(seen, node % nodes, nodes)
            own, own_chance = _estimate(part)
            seen, weight = _mixed(own, seen)
            at, node = place % nodes, np.arange(nodes)
            chance = (weight * own_chance)[at] + (1 - weight[at]) * chance
        return seen[0], rows, chance

    _, root_weight = _mixed(root, sum(branch(latest)[0] for latest in range(CLASSES)))
    for latest in range(CLASSES):
        _, rows, chance = branch(latest)
        chance = root_weight * root_next + (1 - root_weight) * chance
        logs = np.zeros((len(rows), 1))
        for level in range(8):
            one = chance[:, 2**level - 1 : 2 ** (level + 1) - 1]
            logs = np.stack([logs + np.log10(1 - one), logs + np.log10(one)], -1).reshape(len(rows), -1)
        table[rows] = logs
    return table.ravel()


def _kept(df: DataFrame) -> DataFrame:
    """``df``, written to the shared folder and read back: smaller there than a checkpoint."""
    location = fresh_location(df.sparkSession, "byte-model")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _word_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def _words(docs: DataFrame, learnt: str) -> DataFrame:
    """``word, n``: all distinct words, and how often they occur where ``learnt`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learn, other = Counter(), set()

        def rows() -> pa.RecordBatch:
            rest = list(other.difference(learn))
            batch = pa.RecordBatch.from_arrays([pa.array([*learn, *rest], pa.binary()), pa.array([*learn.values(), *[0] * len(rest)], pa.int64())], names=["word", "n"])
            learn.clear()
            other.clear()
            return batch

        for batch in batches:
            for text, use in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = (text.as_py() or b"").lower().split()
                words.append(END)
                (learn if use else other).update(words)
                if len(learn) + len(other) > GATHERED:
                    yield rows()
        yield rows()

    counted = docs.select(F.col("text").cast("binary"), F.coalesce(F.expr(learnt), F.lit(False))).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _learn(words: DataFrame) -> np.ndarray:
    """The tree's table.  What reaches the driver is bounded by its 2**23 cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, _, starts = choices_in(batch.column(0).to_pylist())
                sizes = np.diff(np.append(starts, len(cells)))
                found, at = np.unique(cells, return_inverse=True)
                n = np.bincount(at, np.repeat(batch.column(1).to_numpy(), sizes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n)], names=["cell", "n"])

    counts = words.where("n > 0").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return weighted_model(counts["cell"].to_numpy(), counts["n"].to_numpy())


def _range(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
    """All words of a task's range, and their counts."""
    words, counts = [], [np.zeros(0, np.int64)]
    for batch in batches:
        words += batch.column(0).to_pylist()
        counts.append(batch.column(1).to_numpy())
    return words, np.concatenate(counts)


def _score_words(words: DataFrame, size: int, least: float) -> DataFrame:
    """``id, n, log, word``: each word's log10 probability; ``word`` is null for those that occur less than ``least`` times.

    ``size`` is the number of bytes in all words.
    """
    # Both passes must see the same ranges.
    ranges = words.repartitionByRange(1 + size // RANGE, "word").checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = _range(batches)
        if found:
            begun, n = beginnings_at_ends(found, counts)
            yield pa.RecordBatch.from_arrays([pa.array(begun.view(np.int64)), pa.array(n.astype(np.int64))], names=["begun", "n"])

    several = ranges.mapInArrow(ends, "begun long, n long").groupBy("begun").agg(F.sum("n").alias("n"), F.count("*").alias("ranges")).where("ranges > 1").toArrow()
    shared = several["begun"].to_numpy().view(np.uint64), several["n"].to_numpy()
    model = words.sparkSession.sparkContext.broadcast((_learn(words), shared))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = _range(batches)
        if found:
            names = [word if n >= least else None for word, n in zip(found, counts.tolist(), strict=True)]
            columns = [pa.array(map(_word_id, found), pa.int64()), pa.array(counts), pa.array(word_logs(found, counts, *model.value)), pa.array(names, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "log", "word"])

    return _kept(ranges.mapInArrow(code, "id long, n long, log double, word binary"))


def score_texts(docs: DataFrame, learnt: str = "true") -> DataFrame:
    """Log10 probabilities of each row's text, learnt from the rows where the SQL condition ``learnt`` holds.

    Letters A to Z count as lower case.  Returns ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that occur in learnt rows),
    ``train_tokens``, ``base_score`` (a smoothed model of single words) and
    ``score`` (context-tree weighting).  A null text is empty and has its end
    only; repeated rows are scored each; with nothing learnt, all choices are
    even.  Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    words = _kept(_words(docs, learnt))
    total, distinct, size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum(F.octet_length("word") + 1), F.lit(0))).first()
    bottom, least = total + SMOOTHING * (distinct + 1), max(total * FREQUENT, 1)

    scored = _score_words(words, size, least)
    common = scored.where("word is not null").toArrow()
    frequent = spark.sparkContext.broadcast((common["word"].to_pylist(), np.log10((common["n"].to_numpy() + SMOOTHING) / bottom), common["log"].to_numpy()))
    # Rare words go by their ids from here on.
    scored = scored.where("word is null")
    base = F.log10((F.col("n") + SMOOTHING) / bottom)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, base, logs = frequent.value
        place = dict(zip(names, range(len(names)), strict=True))
        base, logs, row = np.append(base, 0.0), np.append(logs, 0.0), TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(1):
                tokens = (text.as_py() or b"").lower().split()
                tokens.append(END)
                found = np.array([place.get(word, -1) for word in tokens])
                rare = np.flatnonzero(found < 0)
                out.append((row, len(tokens), len(tokens) - len(rare), base[found].sum(), logs[found].sum(), [_word_id(tokens[i]) for i in rare]))
                row += 1
            columns = zip(*out, strict=True) if out else [()] * 6
            types = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "row", "n_tokens", "n_known", "base", "log", "rare"])

    schema = f"doc_id {id_type}, row long, n_tokens long, n_known long, base double, log double, rare array<long>"
    texts = _kept(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(look_up, schema))
    rare = (
        texts.select("row", F.explode("rare").alias("id"))
        .join(scored.select("id", "n", base.alias("b"), F.col("log").alias("l")), "id")
        .groupBy("row")
        .agg(F.count_if(F.col("n") > 0).alias("known"), F.sum("b").alias("b"), F.sum("l").alias("l"))
    )
    rest = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", rest("n_known", "known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), rest("base", "b").alias("base_score"), rest("log", "l").alias("score")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them.

    Ids in the last tenth are marked ``held_out``; nothing is learnt from
    them, nor from rows without an id.
    """
    part = "crc32(cast(doc_id as string)) % 10"
    scored = score_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), f"{part} <> 0")
    return scored.withColumn("held_out", F.coalesce(F.expr(f"{part} = 0"), F.lit(False))).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
