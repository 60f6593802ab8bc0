"""Phrases whose words occur together far more often than apart.

Frequent words get numbers by falling frequency.  Texts become runs of numbers,
and neighbouring numbers are counted as cells of a square table.  The table is
cut into tiles: where a chunk of text fills a tile, its pairs are counted by
direct address; thin tiles are counted as sorted coordinates.  Frequent pairs
are numbered by frequency in turn, so neighbours among *them* are phrases of
three words, and so on: a phrase is only counted where both its shorter halves
are frequent.

The numbers known to every task are bounded.  Items beyond the bound are
numbered by a hash instead, behind a bit map that lets all of them through and
only few others; their counts are summed and tested like all others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.session import fresh_location, shared_dir
from dugout.sources.tables import read_table

#: Bits of the numbers given by frequency, and of the side of a tile.
RANK_BITS, TILE_BITS = 18, 10
#: Bits of the map that stands for all further items.
MAP_BITS = 22
#: Numbers and word kinds that are counted together before they leave a task.
CHUNK = 1 << 20
#: Word numbers in a stored row, and rows counted at a time.  Spark reads thousands of rows at once, so they must be short.
ROW, ROWS = 512, 256
#: Shares of a language's phrases that are ranked apart at first.
SHARES = 32
BREAK = b"\xff"
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
#: Codes made from a hash lie above all others.
HASHED = 1 << 61


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words (A to Z only) of a text, with a break for each mark that ends a piece."""
    return text.translate(BYTES).replace(BREAK, b" \xff ").split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word of a language, and of all its words under a null word."""
    counts: dict[str, Counter] = {}

    def emit() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, found in counts.items() for word, n in found.items()]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [(), (), ()], (pa.string(), pa.binary(), pa.int64()))], names=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = Counter(tokens(text.as_py()))
            words.pop(BREAK, None)
            words[None] = words.total()
            found = counts.setdefault(lang, Counter())
            found.update(words)
        if sum(map(len, counts.values())) > CHUNK // 8:
            yield emit()
    yield emit()


class Numbers:
    """Numbers of frequent items: ranks for the first ones, their own codes for the rest, -1 for all others."""

    def __init__(self, first: np.ndarray, rest: np.ndarray, rank_bits: int):
        self.order = np.argsort(first)
        self.codes, self.rank_bits = first[self.order], rank_bits
        self.map = None
        if len(rest):
            self.map = np.zeros(1 << MAP_BITS, bool)
            self.map[rest] = True

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ranked = self.codes[at] == codes
        other = -1 if self.map is None else np.where(self.map[codes & ((1 << MAP_BITS) - 1)], codes + (1 << self.rank_bits), -1)
        return np.where(ranked, self.order[at], other)


def pair_codes(left: np.ndarray, right: np.ndarray, rank_bits: int) -> np.ndarray:
    """One number for two: exact for two ranks, else a hash above all of those."""
    codes = left << rank_bits | right
    far = (left | right) >> rank_bits > 0
    if far.any():
        mixed = left[far].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right[far].view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        codes[far] = (mixed >> np.uint64(3)).view(np.int64) | HASHED
    return codes


def word_code(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word + BREAK + lang.encode()) >> 3 | HASHED


def rows_of(run: np.ndarray) -> pa.ListArray:
    """A run that ends in a break, cut behind the first break after every ``ROW`` numbers, so that no phrase is cut."""
    breaks = np.flatnonzero(run < 0) + 1
    ends = np.unique(np.append(breaks[np.searchsorted(breaks, np.arange(ROW, len(run), ROW))], len(run)))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(run))


def neighbours(run: np.ndarray, levels: list[Numbers], rank_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring frequent phrases in a run of word numbers, after numbering pairs once for each level."""
    for numbers in levels:
        both = np.flatnonzero((run[:-1] >= 0) & (run[1:] >= 0))
        longer = np.full(max(len(run) - 1, 0), -1)
        longer[both] = numbers(pair_codes(run[both], run[both + 1], rank_bits))
        run = longer
    both = np.flatnonzero((run[:-1] >= 0) & (run[1:] >= 0))
    return run[both], run[both + 1]


def count_pairs(left: np.ndarray, right: np.ndarray, rank_bits: int = RANK_BITS, tile_bits: int = TILE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their counts: full tiles by direct address, the others as sorted coordinates."""
    found = []
    ranked = (left | right) >> rank_bits == 0
    far_left, far_right = left[~ranked], right[~ranked]
    left, right = left[ranked], right[ranked]
    side, cells = 1 << max(rank_bits - tile_bits, 0), 1 << 2 * tile_bits
    tile = (left >> tile_bits) * side + (right >> tile_bits)
    for full in np.flatnonzero(np.bincount(tile, minlength=1) >= cells // 16):
        here = tile == full
        within = (1 << tile_bits) - 1
        counts = np.bincount((left[here] & within) << tile_bits | right[here] & within, minlength=cells)
        cell = np.flatnonzero(counts)
        found.append(((full // side << tile_bits) + (cell >> tile_bits), (full % side << tile_bits) + (cell & within), counts[cell]))
        left, right, tile = left[~here], right[~here], tile[~here]
    codes, counts = np.unique(left << rank_bits | right, return_counts=True)
    found.append((codes >> rank_bits, codes & (1 << rank_bits) - 1, counts))
    order = np.lexsort((far_right, far_left))
    far_left, far_right = far_left[order], far_right[order]
    starts = np.flatnonzero(np.append(True, (far_left[1:] != far_left[:-1]) | (far_right[1:] != far_right[:-1]))[: len(order)])
    found.append((far_left[starts], far_right[starts], np.diff(np.append(starts, len(order)))))
    return tuple(np.concatenate(c) for c in zip(*found))


def numbered(items: DataFrame, rank_bits: int) -> Numbers:
    """Numbers for ``items`` (``code, a``): ranks by falling ``a`` as far as they go."""
    first = items.orderBy(F.desc("a"), "code").limit(1 << rank_bits).select("code").toArrow()["code"].to_numpy()
    rest = np.empty(0, np.int64)
    if len(first) == 1 << rank_bits:
        rest = items.select(F.expr(f"code & {(1 << MAP_BITS) - 1}").alias("bit")).distinct().toArrow()["bit"].to_numpy()
    return Numbers(first, rest, rank_bits)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, rank_bits: int = RANK_BITS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in their language, and words per language.

    The first table is ``lang, phrase, size, a``, the second ``lang, n``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = texts.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("a"))
    words = words.where((F.col("a") >= least) | F.col("word").isNull()).checkpoint()
    totals = words.where("word IS NULL").select("lang", F.col("a").alias("n"))

    def code_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_code(lang, word) for lang, word in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int64())], names=["lang", "phrase", "a", "code"])

    level = words.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), "a")
    level = level.mapInArrow(code_words, "lang string, phrase binary, a long, code long").withColumn("phrase", F.col("phrase").cast("string")).checkpoint()
    numbers = numbered(level, rank_bits)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers(batch.column("code").to_numpy()))], names=[*batch.schema.names, "id"])

    def known_words() -> dict[str, dict[bytes, int]]:
        known: dict[str, dict[bytes, int]] = {}
        for lang, word, rank in zip(*first_words):
            known.setdefault(lang, {})[word] = rank
        return known

    level = level.mapInArrow(number, "lang string, phrase string, a long, code long, id long").checkpoint()
    first = level.where(F.col("id") < 1 << rank_bits).select("lang", F.col("phrase").cast("binary").alias("phrase"), "id").toArrow()
    first_words = [first[c].to_pylist() for c in ("lang", "phrase", "id")]
    word_numbers = numbers

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, runs, size = known_words(), [], 0
        row = lambda: pa.RecordBatch.from_arrays([rows_of(np.concatenate(runs))], names=["run"])
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                of_lang, found = known.get(lang, {}), tokens(text.as_py())
                run = np.array([of_lang.get(word, -1) for word in found] + [-1])
                if word_numbers.map is not None:
                    missed = [i for i in np.flatnonzero(run[:-1] < 0) if found[i] != BREAK]
                    run[missed] = word_numbers(np.array([word_code(lang, found[i]) for i in missed], np.int64))
                runs.append(run)
                size += len(run)
                if size > CHUNK >> 4:
                    yield row()
                    runs, size = [], 0
        if runs:
            yield row()

    location = fresh_location(spark, "word_numbers")
    texts.mapInArrow(encode, "run array<long>").write.parquet(location)
    runs = spark.read.parquet(location)

    levels: list[Numbers] = []
    phrases = [level.select("lang", "phrase", F.lit(1).alias("size"), "a")]
    for size in range(2, longest + 1):

        def count(batches: Iterator[pa.RecordBatch], levels: list[Numbers] = list(levels)) -> Iterator[pa.RecordBatch]:
            waiting, held = [], 0
            counted = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in count_pairs(*map(np.concatenate, zip(*waiting)), rank_bits)], names=["l", "r", "a"])
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    run = batch.column("run").slice(start, ROWS).flatten()  # each row ends in a break
                    waiting.append(neighbours(run.to_numpy(), levels, rank_bits))
                    held += len(waiting[-1][0])
                    if held > CHUNK:
                        yield counted()
                        waiting, held = [], 0
            if waiting:
                yield counted()

        def code_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = pair_codes(*(batch.column(c).to_numpy() for c in ("l", "r")), rank_bits)
                yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(codes)], names=["lang", "phrase", "a", "code"])

        pairs = runs.mapInArrow(count, "l long, r long, a long").groupBy("l", "r").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
        left = level.select(F.col("id").alias("l"), "lang", F.col("phrase").alias("start"))
        right = level.select(F.col("id").alias("r"), F.substring_index("phrase", " ", -1).alias("word"))
        longer = pairs.join(left, "l").join(right, "r").select("l", "r", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "a")
        level = longer.mapInArrow(code_pairs, "lang string, phrase string, a long, code long").checkpoint()
        phrases.append(level.select("lang", "phrase", F.lit(size).alias("size"), "a"))
        if size < longest:
            numbers = numbered(level, rank_bits)
            if not len(numbers.codes):
                break
            levels.append(numbers)
            level = level.mapInArrow(number, "lang string, phrase string, a long, code long, id long").checkpoint()
    found = phrases[0]
    for more in phrases[1:]:
        found = found.unionByName(more)
    return found, totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, rank_bits: int = RANK_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is two to ``longest`` words in a row within a piece of text, and
    occurs ``a`` times.  Its score is ``1000 * a * n / (l * r)``, rounded down,
    at the cut into two parts (``l`` and ``r`` times) where that is lowest.
    Phrases that only occur inside one longer phrase are left out.  A null
    language is ``und``; null texts are empty; repeated rows count each.
    """
    phrases, totals = frequent_phrases(docs, least, longest, rank_bits)
    long_ones = phrases.where("size > 1")
    part = lambda n: F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)
    inner = F.array(part(F.col("size") - 1), part(1 - F.col("size")))
    within = phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    candidates = long_ones.join(within, ["lang", "phrase", "a"], "left_anti")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({"start": part(F.col("k")), "rest": part(F.col("k") - F.col("size"))})
    times = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(times("start", "l"), ["lang", "start"]).join(times("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Products of counts pass 64 bits; these decimals hold them up to 10**14 words.
    score = F.expr("(CAST(1000 AS DECIMAL(4)) * CAST(a AS DECIMAL(15)) * CAST(n AS DECIMAL(15))) DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= most)
    # The best of a language are among the best of its shares, so no task sorts all phrases of a language.
    ranked = best(best(lowest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "share"))
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(read_table(spark, folder, "documents", ["text", "lang"]))
