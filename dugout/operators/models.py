"""A decision-list classifier learned with grouped counts and joins.

Each *feature* maps a row to a key.  Training counts labels per (feature,
key) and keeps the most frequent label (ties: lowest) with its share of the
key's labelled rows.  A part of the training rows, left out of a first count,
measures each feature's accuracy where it applies, and prediction takes, in
order of that accuracy, the first feature whose key was seen in training.
Held-out rows take no part in either; they only measure the finished model.  A *copy* feature predicts a derived
value directly (e.g. a location spelled inside the team name) and is scored
the same way.

Everything is a grouped aggregate or an equi-join, so the model grows with
the data without gathering any vocabulary on the driver; only one accuracy
figure per feature comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Name of the cell that carries the overall most frequent label.
FALLBACK = "overall_mode"


@dataclass(frozen=True)
class Feature:
    """A key for lookup features (``query`` defaults to ``train``), or a derived value to copy."""

    name: str
    train: Callable[[], Column]
    query: Callable[[], Column] | None = None
    copy: bool = False

    def query_key(self) -> Column:
        return (self.query or self.train)()


@dataclass
class DecisionList:
    votes: DataFrame
    order: list[tuple[str, float]]
    features: Sequence[Feature]
    fallback: tuple[object, float]
    label: str
    accuracy: float | None = None

    def predict(self, rows: DataFrame, carry: Sequence[str], out: str = "prediction") -> DataFrame:
        """``carry`` columns plus ``out``, ``<out>_source`` and ``<out>_confidence`` for every row."""
        return predict(self, rows, carry, out)


def fit_votes(train: DataFrame, label: str, features: Sequence[Feature]) -> DataFrame:
    """Per (feature, key): the most frequent label and its share of the key's rows."""
    lookups = [f for f in features if not f.copy]
    cells = F.array(*[F.struct(F.lit(f.name).alias("feature"), f.train().cast("string").alias("key")) for f in lookups])
    long = train.select(F.col(label).alias("label"), F.inline(cells)).where(F.col("key").isNotNull())
    counts = long.groupBy("feature", "key", "label").count()
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("label").alias("label")))
    return counts.groupBy("feature", "key").agg(best.alias("_b"), F.sum("count").alias("_total")).select(
        "feature", "key", F.col("_b.label").alias("label"), (-F.col("_b.neg") / F.col("_total")).alias("share")
    )


def _cells(model_votes: DataFrame, rows: DataFrame, features: Sequence[Feature], carry: Sequence[str], fallback=None) -> DataFrame:
    """One cell per (row, applicable feature): ``_rid``, ``carry``, feature, value, share.

    Every feature of a row becomes a cell in one pass; a single left join on
    (feature, key) fills the lookup cells from the vote table, while copy cells
    carry their derived value.  With ``fallback`` (value, share) every row also
    gets an ``overall_mode`` cell, so no row is lost when nothing applies.
    """
    specs = []
    no_key = F.col("_rid").cast("string")  # matches no vote, and spreads over the join's partitions as a null would not
    for f in features:
        if f.copy:
            key, value = no_key, f.query_key().cast("string")
        else:
            key, value = f.query_key().cast("string"), F.lit(None).cast("string")
        specs.append(F.struct(F.lit(f.name).alias("feature"), key.alias("key"), value.alias("value"), F.lit(None).cast("double").alias("share")))
    if fallback is not None:
        specs.append(
            F.struct(
                F.lit(FALLBACK).alias("feature"),
                no_key.alias("key"),
                F.lit(None if fallback[0] is None else str(fallback[0])).cast("string").alias("value"),
                F.lit(float(fallback[1])).alias("share"),
            )
        )
    ids = rows.withColumn("_rid", F.monotonically_increasing_id())
    cells = ids.select("_rid", *carry, F.inline(F.array(*specs))).where("key is not null")
    votes = model_votes.select("feature", "key", F.col("label").cast("string").alias("_vote"), F.col("share").alias("_vshare"))
    joined = cells.join(votes, ["feature", "key"], "left")
    return joined.select(
        "_rid",
        *carry,
        "feature",
        F.coalesce("_vote", "value").alias("value"),
        F.coalesce("_vshare", "share").alias("share"),
    ).where(F.col("value").isNotNull())


def fit(
    labelled: DataFrame,
    label: str,
    features: Sequence[Feature],
    holdout: float = 0.1,
    seed: int = 7,
    inputs: Sequence[str] | None = None,
) -> DecisionList:
    """Train on a random ``1 - holdout`` of labelled rows and measure accuracy on the rest.

    Features are ordered by their accuracy on a further ``holdout`` of the
    rows, with votes of the remaining ones; then those rows vote as well.

    The split is a seeded hash of the whole row: repeatable on recomputation
    without sorting partitions, and exact repeats of a row stay on one side.
    ``inputs`` names the columns the features read; the rows are narrowed to
    them (and the label) before anything is persisted.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in labelled.columns], F.lit(seed)), F.lit(10000))
    if inputs is not None:
        labelled = labelled.select(*dict.fromkeys([label, *inputs]), bucket.alias("_bucket"))
        bucket = F.col("_bucket")
    share = int(round(holdout * 10000))
    test = labelled.where(bucket < share)
    train = labelled.withColumn("_tuning", bucket < 2 * share).where(bucket >= share)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    votes = fit_votes(train, label, features).persist(StorageLevel.MEMORY_AND_DISK)
    # The overall most frequent label (ties: lowest) and its share, as one aggregate row.
    top = (
        train.groupBy(label)
        .count()
        .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(label).alias("v"))).alias("b"), F.sum("count").alias("n"))
        .collect()[0]
    )
    fallback = (top["b"]["v"], -top["b"]["neg"] / top["n"]) if top["n"] else (None, 0.0)
    scored = _cells(fit_votes(train.where("not _tuning"), label, features), train.where("_tuning"), features, [label])
    hit = F.col("value") == F.col(label).cast("string")
    stats = scored.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("h")).collect()
    ranked = sorted(((r["feature"], r["h"] / r["n"]) for r in stats if r["n"]), key=lambda x: (-x[1], x[0]))
    model = DecisionList(votes, ranked, features, fallback, label)
    evaluated = _choose(model, test, [label], "_pred")
    hits = evaluated.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_pred") == F.col(label).cast("string")).alias("h")
    ).collect()[0]
    model.accuracy = hits["h"] / hits["n"] if hits["n"] else None
    train.unpersist()
    return model


def predict(model: DecisionList, rows: DataFrame, carry: Sequence[str], out: str = "prediction") -> DataFrame:
    """Per row: ``carry`` columns, the prediction from the first applicable feature in learned
    order (else the overall mode), its source and its confidence."""
    return _choose(model, rows, carry, out)


def _choose(model: DecisionList, rows: DataFrame, carry: Sequence[str], out: str) -> DataFrame:
    rank = {name: i for i, (name, _) in enumerate(model.order)}
    accuracy = dict(model.order)
    cells = _cells(model.votes, rows, model.features, carry, fallback=model.fallback)
    cells = cells.where(F.col("feature").isin([*rank, FALLBACK]))
    priority = F.coalesce(F.element_at(F.create_map(*[x for n, i in rank.items() for x in (F.lit(n), F.lit(i))]), F.col("feature")), F.lit(len(rank))) if rank else F.lit(0)
    confidence = F.coalesce(
        F.col("share"),
        F.element_at(F.create_map(*[x for n, a in accuracy.items() for x in (F.lit(n), F.lit(float(a)))]), F.col("feature")) if accuracy else F.lit(None),
    ).cast("double")
    best = F.min(F.struct(priority.alias("p"), F.col("value").alias("v"), F.col("feature").alias("f"), confidence.alias("c")))
    chosen = cells.groupBy("_rid", *carry).agg(best.alias("_b"))
    return chosen.select(
        *carry,
        F.col("_b.v").alias(out),
        F.col("_b.f").alias(f"{out}_source"),
        F.col("_b.c").alias(f"{out}_confidence"),
    )
