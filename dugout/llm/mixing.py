"""Mix document sources to target weights by entropy balancing.

Each source gets a target number of words.  Document rates stay as close as
possible (in entropy) to one copy each while the words of every source meet
its target; the solution tilts a document's odds exponentially by its size,
with one multiplier for each source.  The multipliers solve a convex dual,
found by Newton steps whose sums are grouped aggregates over all documents.
Rates are then rounded to whole copies by a hash of the document, so a rerun
gives the same mix.

Only (id, source, size) is kept between the passes.  A source of any size is
summed map-side, and no step ranks or gathers the rows of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm import spare_name
from dugout.session import shared_dir
from dugout.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
NEWTON_STEPS = 10
#: A tilt that moves by less has settled: rates change by less than a millionth.
SETTLED = 1e-7
#: Rounding tries this many hashes and, in each of the passes, this many shifts between the last two.
SEEDS, SHIFTS, SHIFT_PASSES = 8, 16, 3
#: Tables of sources up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 50_000


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _by_source(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``docs`` joined with the row of their source; null is a source like any other."""
    small = table.count() <= BROADCAST_SOURCES
    keyed = table.withColumnRenamed("source", "_source")
    return docs.join(F.broadcast(keyed) if small else keyed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, n_docs, target``: shares of all words by weight.

    Weights repeat over the sources in code-point order, null last.  A target
    stops at ``most`` times its source's size and the rest is shared again by
    weight, so targets are ``min(most * size, level * weight)`` for the one
    level that uses up all words.  Works on one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    room = F.col("source_size") * most
    # Sources fill up in the order of room per weight; the level is highest before the first that doesn't.
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_first())
    before = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    levels = weighted.withColumn("_level", (F.sum("source_size").over(everything) - before) / open_weight)
    target = F.least(room.cast("double"), F.max("_level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    """Copies per document: one at tilt 0, towards 0 or ``most`` as the tilted odds fall or rise."""
    odds = F.exp(F.greatest(F.lit(-40.0), F.least(F.lit(40.0), tilt * size / mean)))
    return most * odds / (most - 1 + odds)


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = NEWTON_STEPS) -> DataFrame:
    """``targets`` with ``tilt`` and ``mean``, by which rates meet the targets.

    Newton steps are kept inside a bracket that each step narrows, so they
    converge from any start, and end when no tilt moves any more.  Documents of equal source and size count as one
    row with a number, which the sums are over.
    """
    mean = F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1e-9))
    state = _cut(targets.select("*", mean.alias("mean"), F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")))
    cells = _cut(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    rate = F.col("rate")
    for _ in range(steps):
        sums = (
            _by_source(cells, state)
            .withColumn("rate", _rate(F.col("tilt"), F.col("size"), F.col("mean"), most))
            .groupBy("source")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("mean") * rate * (1 - rate / most)).alias("slope"),
            )
        )
        stepped = _by_source(state, sums).withColumns(
            {
                "low": F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("words") > F.col("target"), F.col("tilt")).otherwise(F.col("high")),
                "step": F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope")),
            }
        )
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        still = F.col("words") == F.col("target")
        tilt = F.when(still, F.col("tilt")).when(inside, F.col("step")).otherwise(middle)
        state = _cut(stepped.withColumns({"tilt": tilt, "moved": F.abs(tilt - F.col("tilt"))}).drop("words", "slope", "step"))
        if state.where(F.col("moved") > SETTLED).isEmpty():
            break
        state = state.drop("moved")
    return _cut(targets.join(state.select(F.col("source").alias("_source"), "tilt", "mean"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna({"tilt": 0.0, "mean": 1.0}))


def _copies(shift: Column, most: int) -> Column:
    """Whole copies: the rate plus a number from 0 to 1 made from the document's id, shifted for the whole source."""
    chance = F.pmod(F.xxhash64("doc_id", "seed"), F.lit(1 << 40)) / float(1 << 40)
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
    return F.greatest(F.lit(0), F.least(F.lit(most), F.floor(rate + chance + shift))).cast("long")


def choose_rounding(sizes: DataFrame, balanced: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``balanced`` with the ``seed`` and ``shift`` whose whole copies come nearest to each target."""
    seeds = F.explode(F.array(*map(F.lit, range(SEEDS)))).alias("seed")
    state = _cut(balanced.select("*", seeds, F.lit(-1.0).alias("shift"), F.lit(2.0).alias("width"), F.lit(None).cast("double").alias("off")))
    for _ in range(SHIFT_PASSES):
        shifts = [F.col("shift") + F.col("width") * k / SHIFTS for k in range(SHIFTS + 1)]
        keyed = state.withColumnRenamed("source", "_source")
        small = state.count() <= BROADCAST_SOURCES * SEEDS
        tried = sizes.where("size > 0").join(F.broadcast(keyed) if small else keyed, F.col("source").eqNullSafe(F.col("_source")))
        words = tried.groupBy("_source", "seed").agg(*[F.sum(F.col("size") * _copies(s, most)).alias(f"w{k}") for k, s in enumerate(shifts)])
        # The words rise with the shift: go on between the last shift below the target and the next.
        joined = state.alias("a").join(words.alias("b"), F.col("a.source").eqNullSafe(F.col("b._source")) & (F.col("a.seed") == F.col("b.seed"))).drop("_source").drop(F.col("b.seed"))
        below = sum((F.col(f"w{k}") <= F.col("target")).cast("int") for k in range(1, SHIFTS))
        state = _cut(
            joined.withColumns({"shift": F.col("shift") + F.col("width") * below / SHIFTS, "width": F.col("width") / SHIFTS,
                                "off": F.element_at(F.array(*[F.col(f"w{k}") for k in range(SHIFTS)]), below + 1) - F.col("target"),
                                "over": F.element_at(F.array(*[F.col(f"w{k}") for k in range(1, SHIFTS + 1)]), below + 1) - F.col("target")})
            .select(*state.columns[:-1], "off", "over")
            .withColumn("off", F.col("off").cast("double"))
            .drop(*(["over"] if _ < SHIFT_PASSES - 1 else []))
        )
    nearer_above = F.abs("over") < F.abs("off")
    best = state.select(
        "source", "seed", F.when(nearer_above, F.col("shift") + F.col("width")).otherwise(F.col("shift")).alias("shift"),
        F.when(nearer_above, F.abs("over")).otherwise(F.abs("off")).alias("error"),
    ).groupBy("source").agg(F.min_by(F.struct("seed", "shift"), F.struct("error", "seed")).alias("best"))
    chosen = balanced.join(best.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    return chosen.select(*balanced.columns, F.coalesce("best.seed", F.lit(0)).alias("seed"), F.coalesce("best.shift", F.lit(0.0)).alias("shift"))


def with_copies(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES, into: str = "mix") -> DataFrame:
    """``docs`` with one struct column ``into``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns pass
    through (an own column ``into`` is replaced).  A null text has no words
    and keeps one copy; repeated rows get the same number of copies each.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = _cut(docs.select("doc_id", "source", size.alias("size")))
    plan = _cut(choose_rounding(sizes, balance(sizes, source_targets(sizes, weights, most), most), most))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"), "doc_id", "source", size.alias("size"))
    joined = _by_source(packed, plan)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(_copies(F.col("shift"), most)).cast("long")
    return joined.select("row.*", F.struct("size", "source_size", "target", copies.alias("copies")).alias(into))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, some not at all; the columns stay."""
    mix = spare_name(docs, "mix")
    mixed = with_copies(docs, weights, most, mix).where(F.col(f"{mix}.copies") > 0)
    return mixed.withColumn(mix, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int")))).drop(mix)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = with_copies(read_table(spark, folder, "documents", ["doc_id", "source", "text"]))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "mix.copies")
