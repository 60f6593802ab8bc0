"""Find and redact personal data: mail addresses, IP addresses, card and phone numbers.

Each kind has a strict pattern whose matches always count.  Wider patterns
propose more spans, which may overlap: masked addresses, numbers without a
country code, numbers that the strict patterns run together.  Small boosted
trees judge those by their format and the words before them, and each kind has
a threshold that its labelled examples calibrate.

Everything runs as column expressions inside Spark: texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import spare_name
from dugout.llm.boosting import Trees, fit
from dugout.llm.spans import digest, listed
from dugout.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A match can only start where a run starts or the last match ended.  Saying so, and never giving back
#: characters, keeps very long runs linear without changing what is found.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: For each kind, patterns whose matches the trees judge; those of a later one count only beside the accepted ones before.
WIDE = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}",),
    "ip": (
        r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
        # With one group of zeros left out.
        r"(?<![0-9A-Za-z:])(?=[0-9A-Fa-f:]{3,39}(?![0-9A-Za-z:]))(?!(?:[0-9A-Fa-f]*:){9})(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?(?![0-9A-Za-z:])",
    ),
    "card": (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",),
    "phone": (
        r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        # National numbers: a zero and an area, in pairs or with the rest in one to three groups.
        r"(?<![0-9])(?:0[1-9](?:[\x20.-][0-9]{2}){4}|\(?0[1-9][0-9]{1,4}(?:\)\x20?|\x20?[\x20/-]\x20?)[0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,2})(?![0-9])",
        # Any other separated run of 7 to 15 digits.
        r"(?<![0-9])(?=[0-9(]{1,14}[\x20()./-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
}
#: Texts without any of these have no match of either.
WORTH_READING = r"[0-9@]|[(\[](?:at|AT)[)\]]"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
BEFORE = 24
#: How a national phone number starts, and how dates, years, decimals and round numbers are written.
NATIONAL = r"^\(?0[1-9]"
NUMBER = (
    r"^(?:[0-3]?[0-9][\x20./-][01]?[0-9][\x20./-](?:1[0-9]|20)[0-9]{2}|(?:1[0-9]|20)[0-9]{2}[\x20./-][01]?[0-9][\x20./-][0-3]?[0-9])(?![0-9])"
    r"|^(?:1[0-9]|20)[0-9]{2}[\x20/-]{1,2}(?:1[0-9]|20)[0-9]{2}$|^[0-9]+\.[0-9]+$|^[0-9]{1,3}(?:[\x20.][0-9]{3})*[\x20.]000$"
)
CUES = r"(?i)(?:mail|contact|write|phone|t[eé]l|call|fax|mobile|m[oó]vil|handy|ruf|llam|appel|card|visa|pay|host|server|addr)[a-z]*[^a-z0-9]*(?:\w+\W+)?$"
COUNTER_CUES = r"(?i)(?<!\p{L})(?:order|invoice|isbn|item|part|ref|serial|version|build|id|no)[a-z]*[^a-z0-9]*$"

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches, leftmost and not overlapping, placed by the lengths of what lies between them."""
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"))

    # The last gap has no match behind it.
    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a strict match must also hold."""

    def holds(span: Column) -> Column:
        value = span["value"]
        if kind == "ip":
            return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
        if kind == "card":
            return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
        if kind == "phone":
            return F.length(_digits(value)).between(9, 15)
        return F.lit(True)

    return holds


def _features(span: Column, text: Column) -> list[Column]:
    """Numbers that the trees see: kind, digits, check digit, plus sign, brackets, separators, cues before it, and whether it is written like a national phone number or another number."""
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - BEFORE, F.lit(0)).cast("int") + 1, F.least(span["start"], F.lit(BEFORE)).cast("int"))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    return [
        F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]) - 1,
        F.length(_digits(value)),
        flag(F.call_function("luhn_check", _digits(value))),
        flag(value.startswith("+")),
        flag(value.contains("(")),
        F.length(F.regexp_replace(value, "[^\\x20./:-]", "")),
        flag(before.rlike(CUES)),
        flag(before.rlike(COUNTER_CUES)),
        flag((span["kind"] == "phone") & value.rlike(NATIONAL)),
        flag((span["kind"] == "phone") & value.rlike(NUMBER)),
    ]


#: Examples made up to train the trees: the features in order, then whether such a span is personal data.
LABELLED = (
    (0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1), (0, 0, 0, 0, 1, 2, 1, 0, 0, 0, 1), (0, 2, 0, 0, 1, 1, 0, 0, 0, 0, 1), (0, 0, 0, 0, 0, 3, 1, 0, 0, 0, 1), (0, 4, 0, 0, 1, 4, 0, 1, 0, 0, 1),
    (1, 20, 0, 0, 0, 7, 0, 0, 0, 0, 1), (1, 14, 0, 0, 0, 7, 1, 0, 0, 0, 1), (1, 9, 1, 0, 0, 7, 0, 0, 0, 0, 1), (1, 8, 0, 0, 0, 7, 0, 1, 0, 0, 0), (1, 12, 0, 0, 0, 7, 0, 1, 0, 0, 0),
    (2, 16, 1, 0, 0, 0, 0, 0, 0, 0, 1), (2, 16, 1, 0, 0, 3, 0, 0, 0, 0, 1), (2, 15, 1, 0, 0, 0, 1, 0, 0, 0, 1), (2, 13, 1, 0, 0, 0, 0, 0, 0, 0, 1), (2, 19, 1, 0, 0, 0, 0, 0, 0, 0, 1), (2, 16, 1, 0, 0, 3, 1, 0, 0, 0, 1),
    (2, 16, 0, 0, 0, 0, 0, 0, 0, 0, 0), (2, 16, 0, 0, 0, 3, 0, 0, 0, 0, 0), (2, 13, 0, 0, 0, 0, 0, 1, 0, 0, 0), (2, 14, 0, 0, 0, 0, 0, 0, 0, 0, 0), (2, 16, 0, 0, 0, 0, 1, 0, 0, 0, 0), (2, 19, 0, 0, 0, 0, 0, 1, 0, 0, 0),
    (3, 11, 0, 1, 1, 3, 0, 0, 0, 0, 1), (3, 11, 1, 1, 1, 3, 0, 0, 0, 0, 1), (3, 12, 0, 1, 0, 3, 0, 0, 0, 0, 1), (3, 10, 0, 0, 1, 2, 0, 0, 0, 0, 1), (3, 10, 1, 0, 1, 2, 0, 0, 0, 0, 1), (3, 10, 0, 0, 0, 2, 1, 0, 0, 0, 1), (3, 11, 0, 0, 0, 3, 1, 0, 0, 0, 1),
    (3, 10, 0, 0, 0, 2, 0, 0, 0, 0, 0), (3, 10, 1, 0, 0, 2, 0, 0, 0, 0, 0), (3, 10, 0, 0, 0, 2, 0, 1, 0, 0, 0), (3, 11, 0, 0, 0, 3, 0, 1, 0, 0, 0), (3, 12, 0, 0, 0, 3, 0, 0, 0, 0, 0), (3, 13, 0, 0, 0, 3, 0, 0, 0, 0, 0),
    (1, 5, 0, 0, 0, 3, 0, 0, 0, 0, 1), (1, 6, 1, 0, 0, 3, 1, 0, 0, 0, 1), (1, 3, 0, 0, 0, 2, 0, 0, 0, 0, 1), (1, 3, 0, 0, 0, 2, 0, 1, 0, 0, 1), (1, 5, 0, 0, 0, 3, 0, 1, 0, 0, 1), (1, 7, 0, 0, 0, 3, 0, 1, 0, 0, 1), (1, 8, 1, 0, 0, 4, 0, 1, 0, 0, 1), (1, 12, 0, 0, 0, 6, 0, 0, 0, 0, 1),
    (1, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 2, 1, 0, 0, 0, 0), (1, 0, 0, 0, 0, 2, 0, 1, 0, 0, 0), (1, 1, 0, 0, 0, 2, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 3, 0, 0, 0, 0, 0),
    (3, 10, 0, 0, 0, 4, 0, 0, 1, 0, 1), (3, 10, 1, 0, 0, 4, 1, 0, 1, 0, 1), (3, 10, 0, 0, 0, 4, 0, 1, 1, 0, 0), (3, 10, 0, 0, 0, 1, 0, 0, 1, 0, 1), (3, 10, 1, 0, 0, 1, 1, 0, 1, 0, 1), (3, 10, 0, 0, 0, 1, 0, 1, 1, 0, 0),
    (3, 11, 0, 0, 0, 2, 0, 0, 1, 0, 1), (3, 11, 1, 0, 0, 2, 1, 0, 1, 0, 1), (3, 11, 0, 0, 0, 2, 0, 1, 1, 0, 0), (3, 11, 0, 0, 0, 1, 0, 0, 1, 0, 1), (3, 11, 1, 0, 0, 1, 1, 0, 1, 0, 1), (3, 11, 0, 0, 0, 1, 0, 1, 1, 0, 0),
    (3, 9, 0, 0, 0, 2, 0, 0, 1, 0, 1), (3, 9, 1, 0, 0, 2, 1, 0, 1, 0, 1), (3, 9, 0, 0, 0, 2, 0, 1, 1, 0, 0), (3, 8, 0, 0, 0, 1, 0, 0, 1, 0, 1), (3, 8, 1, 0, 0, 1, 1, 0, 1, 0, 1), (3, 8, 0, 0, 0, 1, 0, 1, 1, 0, 0),
    (3, 12, 0, 0, 0, 3, 0, 0, 1, 0, 1), (3, 12, 1, 0, 0, 3, 1, 0, 1, 0, 1), (3, 12, 0, 0, 0, 3, 0, 1, 1, 0, 0), (3, 10, 0, 0, 1, 1, 0, 0, 1, 0, 1), (3, 7, 0, 0, 0, 1, 1, 0, 0, 0, 1), (3, 7, 0, 0, 0, 1, 0, 0, 0, 0, 0),
    (3, 7, 1, 0, 0, 1, 0, 1, 0, 0, 0), (3, 9, 0, 0, 0, 2, 1, 0, 0, 0, 1), (3, 9, 0, 0, 0, 2, 0, 0, 0, 0, 0), (3, 9, 1, 0, 0, 2, 0, 1, 0, 0, 0), (3, 9, 0, 0, 0, 3, 1, 0, 0, 0, 1), (3, 9, 0, 0, 0, 3, 0, 0, 0, 0, 0),
    (3, 9, 1, 0, 0, 3, 0, 1, 0, 0, 0), (3, 8, 0, 0, 0, 3, 1, 0, 0, 0, 1), (3, 8, 0, 0, 0, 3, 0, 0, 0, 0, 0), (3, 8, 1, 0, 0, 3, 0, 1, 0, 0, 0), (3, 10, 0, 0, 0, 4, 1, 0, 0, 0, 1), (3, 10, 0, 0, 0, 4, 0, 0, 0, 0, 0),
    (3, 10, 1, 0, 0, 4, 0, 1, 0, 0, 0), (3, 12, 0, 0, 0, 3, 1, 0, 0, 0, 1), (3, 12, 0, 0, 0, 3, 0, 0, 0, 0, 0), (3, 12, 1, 0, 0, 3, 0, 1, 0, 0, 0), (3, 8, 0, 0, 0, 2, 0, 0, 0, 1, 0), (3, 8, 0, 0, 0, 2, 1, 0, 0, 1, 0),
    (3, 8, 0, 0, 0, 2, 0, 0, 1, 1, 0), (3, 8, 0, 0, 0, 2, 1, 0, 1, 1, 0), (3, 8, 0, 0, 0, 1, 0, 0, 0, 1, 0), (3, 8, 0, 0, 0, 1, 1, 0, 0, 1, 0), (3, 10, 0, 0, 0, 3, 0, 0, 1, 1, 0), (3, 10, 0, 0, 0, 3, 1, 0, 1, 1, 0),
    (3, 7, 0, 0, 0, 2, 0, 0, 0, 1, 0), (3, 7, 0, 0, 0, 2, 1, 0, 0, 1, 0), (3, 9, 0, 0, 0, 1, 0, 0, 0, 1, 0), (3, 9, 0, 0, 0, 1, 1, 0, 0, 1, 0), (3, 7, 0, 0, 1, 1, 0, 0, 0, 0, 0), (3, 9, 0, 0, 1, 3, 0, 0, 0, 0, 0),
)


@cache
def judge() -> tuple[Trees, tuple[float, ...]]:
    """The trees, and for each kind the score halfway between its weakest true and its strongest false example."""
    table = np.array(LABELLED, float)
    rows, labels = table[:, :-1], table[:, -1]
    trees = fit(rows, labels, trees=12, depth=3, rate=0.5, ridge=0.1, least=0.05)
    scores = trees.scores(rows)
    limits = []
    for kind in range(len(KINDS)):
        true, false = (scores[(rows[:, 0] == kind) & (labels == label)] for label in (1, 0))
        limits.append(float((true.min() + max(false, default=0.5)) / 2))
    return trees, tuple(limits)


def _apart(span: Column, spans: Column) -> Column:
    return ~F.exists(spans, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with the column ``into``: for each kind, arrays ``strict`` and ``all`` of spans by start.

    A null or empty text has no spans.  Other columns pass through (an own
    column ``into`` is replaced); repeated rows each keep their row.
    """
    trees, limits = judge()
    content = F.col("_row")[text]
    none = F.array().cast(SPANS)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("_row"))
    rows = rows.withColumn("_read", F.coalesce(content.rlike(WORTH_READING), F.lit(False)))
    found = {}
    for kind in KINDS:
        worth = F.col("_read") & content.contains({"email": "@", "phone": "+", "ip": "."}.get(kind, ""))
        found[f"_strict_{kind}"] = F.when(worth, F.filter(_spans(content, STRICT[kind], kind), _valid(kind))).otherwise(none)
        for i, pattern in enumerate(WIDE[kind]):
            found[f"_wide_{kind}_{i}"] = F.when(F.col("_read"), _spans(content, pattern, kind)).otherwise(none)
    rows = rows.withColumns(found)
    strict = F.concat(*[F.col(f"_strict_{kind}") for kind in KINDS])
    personal = []
    for kind, limit in zip(KINDS, limits, strict=True):
        rows = rows.withColumn(f"_added_{kind}", none)
        for i in range(len(WIDE[kind])):
            taken = F.concat(strict, F.col(f"_added_{kind}"))
            added = F.filter(F.col(f"_wide_{kind}_{i}"), lambda s: _apart(s, taken) & (trees.column(_features(s, content)) >= limit))
            rows = rows.withColumn(f"_added_{kind}", F.concat(F.col(f"_added_{kind}"), added))
        everything = F.array_sort(F.concat(F.col(f"_strict_{kind}"), F.col(f"_added_{kind}")), lambda a, b: (a["start"] - b["start"]).cast("int"))
        personal.append(F.struct(F.col(f"_strict_{kind}").alias("strict"), everything.alias("all")).alias(kind))
    return rows.select("_row.*", F.struct(*personal).alias(into))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    Spans that overlap become one replacement.  Texts without any are
    unchanged, and all columns stay.
    """
    personal = spare_name(docs, "personal")
    spans = F.array_sort(F.concat(*[F.col(f"{personal}.{kind}.all") for kind in KINDS]), lambda a, b: (a["start"] - b["start"]).cast("int"))
    content = F.col(f"`{text}`")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(content, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        new = F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], new)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(content, state["at"].cast("int") + 1, F.length(content)))
    found = with_personal_data(docs, text, personal).withColumn(personal, spans)
    return found.withColumn(text, F.when(F.size(personal) > 0, F.aggregate(personal, start, replace, rest)).otherwise(content)).drop(personal)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict matches, and all spans."""
    found = with_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    strict = F.concat(*[F.col(f"personal.{kind}.strict") for kind in KINDS])
    everything = F.concat(*[F.col(f"personal.{kind}.all") for kind in KINDS])
    counts = [F.size(f"personal.{kind}.strict").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, digest(strict).alias("base_sha256"), listed(everything).alias("spans"))
