"""Find texts that share most of their word shingles, and keep one of each group.

A text is the set of its distinct word shingles.  Its signature is 40 MinHash
values of 12 bits, in 8 chunks of 5.  Two signatures that differ in at most 15
values differ in at most one value of some chunk, so they agree on one of the
40 keys that leave one value of a chunk out.  At a similarity of 0.85, the
chance that a pair shares no key is below one in a million.

Texts under one key are not all joined with each other.  Each is first
compared with one text of its key, the hub, which settles most groups
of copies.  What is still in different groups is compared inside tasks, block
by block, and only links that join groups leave the task.  Links are confirmed
on the full sets.  Exact copies are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import spare_name
from dugout.operators.graph import connected_components
from dugout.session import shared_dir
from dugout.sources.tables import read_table

CHUNKS, LANES, BITS = 8, 5, 12
SIGNATURE = [f"s{c}" for c in range(CHUNKS)]
#: How often texts are compared with one other of their key before all pairs left over are.  Each turn costs dozens
#: of small shuffles; one settles groups of copies.
HUB_TURNS = 1
#: Texts, and shingles (each text counts as 1,000 more), of one key that a task compares in one go.
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 1 << 21
#: Id lists up to this length are broadcast; longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, CHUNKS * LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, CHUNKS * LANES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text with fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    n = min(size, len(words))
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        rolled = rolled * _MIX + hashes[k : k + len(rolled)]
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled * _MIX)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values, five to a chunk, as whole numbers below 2**60."""
    lowest = (shingles[:, None] * _FACTORS + _OFFSETS).min(0)
    values = (lowest * _MIX >> np.uint64(64 - BITS)).reshape(CHUNKS, LANES)
    return (values << (np.arange(LANES, dtype=np.uint64) * np.uint64(BITS))).sum(1, dtype=np.uint64)


def with_signatures(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its id, ``node`` (a 64-bit hash of its set, null if empty), ``n_shingles`` and the signature."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts, signatures = [], [], np.zeros((batch.num_rows, CHUNKS), np.int64)
            for i, content in enumerate(batch.column(1)):
                shingles = shingle_set(content.as_py() or b"", size)
                counts.append(len(shingles))
                nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                if len(shingles):
                    signatures[i] = signature(shingles)
            columns = [batch.column(0), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), *map(pa.array, signatures.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=[doc_id, "node", "n_shingles", *SIGNATURE])

    schema = f"`{doc_id}` {id_type}, node long, n_shingles long, " + ", ".join(f"{s} long" for s in SIGNATURE)
    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("binary")).mapInArrow(work, schema)


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` of each row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(content.as_py() or b"", size) for content in batch.column(0)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(work, "node long, shingles array<long>")


def _keys() -> Column:
    """All keys of a signature: a chunk without one of its values, and which one that is."""
    keys = []
    for c, column in enumerate(SIGNATURE):
        for lane in range(LANES):
            others = ((1 << BITS * LANES) - 1) ^ (((1 << BITS) - 1) << BITS * lane)
            keys.append(F.col(column).bitwiseAND(F.lit(others)).bitwiseOR(F.lit(lane << BITS * LANES | (c * LANES + lane) << BITS * lane)))
    return F.array(*keys)


def _differences(a: str, b: str) -> Column:
    """In how many values two signatures differ."""
    ones = sum(1 << BITS * lane for lane in range(LANES))
    total = []
    for s in SIGNATURE:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        for shift in (6, 3):  # the lower half of each value gathers its upper half
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2))
        total.append(F.bit_count(x.bitwiseAND(F.lit(ones))))
    return reduce(Column.__add__, total)


def most_different(percent: int) -> int:
    """In how many values signatures may differ before a pair is ruled out unread.

    Pairs just similar enough differ in more than that once in a million.
    """
    n, p = CHUNKS * LANES, 1 - percent / 100
    above = 0.0
    for k in range(n, 0, -1):
        above += comb(n, k) * p**k * (1 - p) ** (n - k)
        if above > 1e-6:
            return k
    return 0


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _limited(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it is short; a longer one is left to a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _sets_of(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the documents whose id is in ``_id`` of ``ids``."""
    ids = _cut(ids.distinct())
    read = docs.select("doc_id", "text").join(_limited(ids), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return _cut(_with_sets(read, size).dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, texts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets are similar enough.

    Lengths and signatures rule out most others before any text is read again;
    then only one document of each text still in question is.
    """
    near = (
        pairs.join(texts.select(F.col("node").alias("a"), F.struct("*").alias("ta")), "a")
        .join(texts.select(F.col("node").alias("b"), F.struct("*").alias("tb")), "b")
        .where(F.least("ta.n_shingles", "tb.n_shingles") * 100 >= F.greatest("ta.n_shingles", "tb.n_shingles") * percent)
        .where(_differences("ta", "tb") <= most_different(percent))
    )
    near = _cut(near.select("a", "b", F.col("ta.first_id").alias("ia"), F.col("tb.first_id").alias("ib")))
    sets = _sets_of(near.select(F.explode(F.array("ia", "ib")).alias("_id")), docs, size)
    both = near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"
    )
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b")


def _dealt(members: DataFrame, weight: Column, limit: int, sets: DataFrame | None = None) -> DataFrame:
    """``members`` sorted by ``key`` and ``pair``, the two blocks of the key that meet there.

    A key that weighs more than ``limit`` is cut into blocks.  Texts apart from
    the key's hub meet all blocks, the others only those apart.
    ``sets`` are added last, so that they are sent under each key only once.
    """
    sizes = members.groupBy("key").agg(F.sum(F.when(F.col("apart"), weight).otherwise(0)).alias("strays"), F.sum(F.when(F.col("apart"), 0).otherwise(weight)).alias("others"))
    whole = F.col("strays") + F.col("others") <= limit
    blocks = [F.when(whole, least).otherwise(F.ceil(F.col(part) / limit)).alias(part) for part, least in (("strays", 1), ("others", 0))]
    met = members.join(sizes.where("strays > 0").select("key", whole.alias("whole"), *blocks), "key")
    draw = F.xxhash64("node", F.lit("block"))
    met = met.withColumn("block", F.when(F.col("apart") | F.col("whole"), F.pmod(draw, "strays")).otherwise(F.col("strays") + F.pmod(draw, F.greatest("others", F.lit(1)))))
    last = F.when(F.col("apart") | F.col("whole"), F.col("strays") + F.col("others")).otherwise(F.col("strays")) - 1
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    pair = F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other")
    dealt = met.withColumn("pair", pair).drop("whole", "strays", "others", "other")
    return (dealt.join(sets, "node") if sets else dealt).repartition("key", "pair").sortWithinPartitions("key", "pair")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with equal first two columns; lists become arrays."""
    rest = None
    for batch in batches:
        columns = []
        for column in batch.columns:
            if pa.types.is_list(column.type):
                values, rows = column.values.to_numpy(), np.empty(len(column), object)
                for i, (a, b) in enumerate(pairwise(column.offsets.to_pylist())):
                    rows[i] = values[a:b]
                columns.append(rows)
            else:
                columns.append(column.to_numpy(zero_copy_only=False))
        if rest:
            columns = [np.concatenate(both) for both in zip(rest, columns, strict=True)]
        key, pair = columns[:2]
        starts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1).tolist()]
        for a, b in pairwise(starts):
            yield [c[a:b] for c in columns]
        rest = [c[starts[-1] :] for c in columns]
    if rest and len(rest[0]):
        yield rest


class _Cell:
    """Texts of one key, and which pairs of them are to be compared here."""

    def __init__(self, columns: list[np.ndarray], percent: int, most: int):
        key, pair, self.node, label, self.apart, self.block, self.counts = columns[:7]
        self.signatures = np.array(columns[7 : 7 + CHUNKS])
        self.group = np.unique(label, return_inverse=True)[1]
        self.percent, self.most = percent, most
        lane = int(key[0]) >> BITS * LANES
        self.chunk, self.first_lane = (int(key[0]) >> BITS * lane & (1 << BITS) - 1) // LANES, lane == 0
        self.one_block = int(pair[0]) >> 32 == int(pair[0]) & (1 << 32) - 1

    def partners(self, i: int) -> np.ndarray:
        """Texts in other groups that may be similar to text ``i`` and have no earlier key in common with it."""
        wanted = (self.group != self.group[i]) & (~self.apart | (np.arange(len(self.node)) > i))
        if not self.one_block:
            wanted &= self.block != self.block[i]
        found = np.flatnonzero(wanted)
        counts = self.counts[found]
        found = found[np.minimum(counts, self.counts[i]) * 100 >= np.maximum(counts, self.counts[i]) * self.percent]
        x = self.signatures[:, found] ^ self.signatures[:, i : i + 1]
        for shift in (6, 3):  # the lower half of each value gathers its upper half
            x |= x >> shift
        x |= x >> 1 | x >> 2
        differ = np.bitwise_count(x & sum(1 << BITS * lane for lane in range(LANES)))
        here = (differ[: self.chunk] > 1).all(0) & (self.first_lane | (differ[self.chunk] == 1))
        return found[here & (differ.sum(0) <= self.most)]


def _unsettled(percent: int):
    """A task's work: the texts of each cell that have a partner there, as ``key, node``."""

    most = most_different(percent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _cells(batches):
            cell = _Cell(columns, percent, most)
            open_ = np.zeros(len(cell.node), bool)
            for i in np.flatnonzero(cell.apart):
                partners = cell.partners(i)
                open_[partners] = True
                open_[i] |= len(partners) > 0
            if open_.any():
                yield pa.RecordBatch.from_arrays([pa.array(columns[0][open_]), pa.array(cell.node[open_])], names=["key", "node"])

    return work


def _joined(percent: int):
    """A task's work: links ``a, b`` that join groups of a cell, confirmed on the full sets."""

    most = most_different(percent)

    def links(cell: _Cell, sets: np.ndarray) -> Iterator[tuple[int, int]]:
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        numbered = np.split(numbers, np.cumsum(cell.counts)[:-1])
        marked = np.zeros(len(numbers), bool)
        for i in np.flatnonzero(cell.apart):
            partners = cell.partners(i)
            if not len(partners):
                continue
            marked[numbered[i]] = True
            counts = cell.counts[partners]
            shared = np.add.reduceat(marked[np.concatenate([numbered[j] for j in partners])], np.cumsum(counts) - counts, dtype=np.int64)
            marked[numbered[i]] = False
            for j in partners[shared * 100 >= (counts + cell.counts[i] - shared) * percent]:
                if cell.group[j] != cell.group[i]:
                    cell.group[cell.group == cell.group[j]] = cell.group[i]
                    yield cell.node[i], cell.node[j]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _cells(batches):
            if found := list(links(_Cell(columns, percent, most), columns[-1])):
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()) for nodes in zip(*found, strict=True)], names=["a", "b"])

    return work


def _links_left(placed: DataFrame, texts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between texts that share a key but are still in different groups; enough of them to join the groups.

    Signatures alone tell which texts are still in question under which key;
    only for those are the full sets dealt out.
    """
    columns = ["key", "pair", "node", "label", "apart", "block", "n_shingles", *SIGNATURE]
    # A key of two texts is settled: one was the hub that the other was compared with.
    signed = placed.where("members > 2").select("key", "node", "label", "apart").join(texts.drop("first_id"), "node")
    unsettled = _dealt(signed, F.lit(1), BLOCK_TEXTS).select(*columns).mapInArrow(_unsettled(percent), "key long, node long")
    unsettled = _cut(unsettled.distinct())
    sets = _sets_of(unsettled.select("node").distinct().join(texts, "node").select(F.col("first_id").alias("_id")), docs, size)
    members = signed.join(unsettled, ["key", "node"])
    return _dealt(members, F.col("n_shingles") + 1000, BLOCK_SHINGLES, sets).select(*columns, "shingles").mapInArrow(_joined(percent), "a long, b long")


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").select("node", F.col("component").alias("label"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Rows with their text's node, and the group of each node that is linked.

    The first has ``doc_id, node, n_shingles`` for each row of ``docs``, the
    second ``node, label``; a node that it lacks is alone.
    """
    signed = _cut(with_signatures(docs, size))
    texts = _cut(
        signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), *[F.min(s).alias(s) for s in SIGNATURE])
    )
    keyed = texts.select("node", F.explode(_keys()).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("key")
    members = _cut(keyed.join(shared, "key"))

    links, groups = None, texts.limit(0).select("node", F.col("node").alias("label"))
    for turn in range(HUB_TURNS + 1):
        # Each turn draws another hub for each key; texts already in its group are left out.
        placed = _cut(members.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node")))
        hubs = placed.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("hub"), F.col("label").alias("hub_label"))).alias("_h"), F.count(F.lit(1)).alias("members"))
        placed = placed.join(hubs.select("key", "_h.hub", "_h.hub_label", "members"), "key").withColumn("apart", F.col("label") != F.col("hub_label"))
        if turn < HUB_TURNS:
            pairs = placed.where("apart").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
            found = _confirmed(pairs.distinct(), texts, docs, size, percent)
        else:
            found = _links_left(placed, texts, docs, size, percent)
        links = _cut(links.unionByName(found) if links else found)
        groups = _cut(_groups(links))
    return signed.select("doc_id", "node", "n_shingles"), groups


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each row: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when they share at least ``percent`` per cent of the
    ``size``-word shingles that either has.  ``component_id`` is the smallest
    id that links lead to, and the row that has it is kept.  A text without
    words is linked with nothing and kept.  Repeated rows get equal results;
    a null id is kept only if its group has no other.
    """
    rows, groups = near_duplicate_groups(docs, size, percent)
    labelled = rows.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    alone = labelled.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    smallest = labelled.where("node is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = labelled.where("node is not null").join(smallest, "label").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``
    (null last).

    Rows are told apart by id and text, so repeated ids with different texts
    are judged each; of fully repeated rows, one stays.  Columns stay as they
    are.
    """
    # Exactly equal (id, text) rows share this identity, and the smallest id comes first.
    identity = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = _cut(near_duplicates(docs.select(identity.alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("_id"), "kept"))
    own = spare_name(docs, "own")
    listed = lambda ids: _limited(ids.select(F.col("_id").alias(own)).distinct())
    rest = docs.withColumn(own, identity).join(listed(found.where("not kept")), own, "left_anti")
    repeated = _cut(found.where("kept").groupBy("_id").count().where("count > 1"))
    if not repeated.isEmpty():
        again = rest.join(listed(repeated), own, "left_semi").dropDuplicates([own])
        rest = rest.join(listed(repeated), own, "left_anti").unionByName(again)
    return rest.drop(own)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), size=3, percent=85)
