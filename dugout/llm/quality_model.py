"""Learned quality classifier: boosted trees over statistics of the text.

The statistics describe the text alone (lengths, repetition, kinds of
characters); its id, language and source are never looked at.  The trees are
fitted on a bounded sample of labelled rows and then score every row in one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.boosting import Trees, fit
from dugout.llm.quality_rules import Limits, chunks, measure
from dugout.sources.tables import read_table

#: Most labelled rows that the trees are fitted on; more are thinned out by a hash of the id.
FIT_ROWS = 20_000
CHARACTERS = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "marks": b"!?",
    "stops": b".,;:",
    "brackets": b"(){}[]_=/\\^~+\"'`@-",
    "other": bytes(range(0x80, 0x100)),
}
STATISTICS = 10 + len(CHARACTERS)


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of numbers for each text; an empty text gives zeros."""
    m = measure(texts, Limits(max_repeated=((2, 1.0), (5, 1.0))))
    size = np.fromiter(map(len, texts), float, len(texts))
    per = lambda top, bottom: top / np.maximum(bottom, 1)
    words = [t.split() for t in texts]
    distinct = np.fromiter((len(set(w)) for w in words), float, len(texts))
    lines = np.fromiter((t.count(b"\n") + 1 for t in texts), float, len(texts))
    columns = [
        np.log1p(m["n_words"]),
        per(m["word_chars"], m["n_words"]),
        per(m["n_symbols"], m["n_words"]),
        per(m["n_dup_lines"], lines),
        per(m["n_repeat_words"], m["n_words"]),
        m["repeated_share"],
        m["line_share"],
        per(distinct, m["n_words"]),
        per(m["n_words"], lines),
        np.log1p(lines),
    ]
    for drop in CHARACTERS.values():
        columns.append(per(size - np.fromiter((len(t.translate(None, drop)) for t in texts), float, len(texts)), size))
    return np.stack(columns, 1)


def with_statistics(docs: DataFrame, trees: Trees | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each row with its statistics, or with its score where ``trees`` are given."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                found = statistics(texts)
                out = pa.array(trees.scores(found)) if trees else pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), out], names=[doc_id, "found"])

    kind = "double" if trees else "array<double>"
    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("binary")).mapInArrow(work, f"`{doc_id}` {id_type}, found {kind}")


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Trees:
    """Trees from the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) that have a document.

    Null ids and labels are left out; an id labelled both ways takes the
    majority, 1 in a tie.  At most about ``most`` rows, their statistics only,
    reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    total = known.count()
    if total > most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * most // total)
    # Bounded by ``most`` rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left_semi")
    rows = with_statistics(sample).join(F.broadcast(known), "doc_id").toPandas()
    return fit(np.array(rows["found"].tolist()).reshape(-1, STATISTICS), rows["label"].to_numpy(), least=3.0)


def share_of_ids(parts: int) -> Column:
    """The part (0 to parts - 1) that a document's id falls in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from 0 to 1, learnt from two thirds of the labels.

    Ids in the other third are marked ``held_out``; a null id is not.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    trees = fit_quality(docs, read_table(spark, folder, "labels").where(share_of_ids(3) != 1))
    held_out = F.coalesce(share_of_ids(3) == 1, F.lit(False))
    return with_statistics(docs, trees).select("doc_id", held_out.alias("held_out"), F.col("found").alias("score"), (F.col("found") >= 0.5).cast("int").alias("predicted"))
