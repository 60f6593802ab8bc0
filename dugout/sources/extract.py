"""Extract raw tables from landed responses.

One read schema serves every season: a dataset's columns are declared once as
(name, type), and each column is read from the parsed record by its JSON path
(``league_id`` is field ``id`` of object ``league``).  Fields outside the list
are never read; fields a record lacks are null.  All seasons are decoded in a
single scan of the response table, with the season and sport scope pushed to
the Parquet reader.

Two general tools sit beside it: :func:`flatten_struct` turns nested struct
columns into flat ``parent_child`` columns, and :func:`union_drifting` appends
frames whose columns drift, refusing silent type coercion.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.json import extract, json_text
from dugout.functions.numbers import parse_signed_int
from dugout.sources.responses import explode_records, first_accepted

Field = tuple[str, str]  # (flat column name, raw type)


def field_path(name: str) -> str:
    """JSON path of a flat raw column: the first '_' separates object and field."""
    return name.replace("_", ".", 1)


def season_filter(column: Column, years: Iterable[int] | None) -> Column | None:
    """Predicate for a year scope; a contiguous range becomes a pushed-down BETWEEN."""
    if years is None:
        return None
    if isinstance(years, range) and abs(years.step) == 1 and len(years) > 0:
        return column.between(min(years), max(years))
    values = sorted(set(years))
    return column.isin(values)


def sport_filter(sport_id: int | None) -> Column:
    """Requests naming ``sport_id`` when above 0, else requests naming no sport."""
    if sport_id is not None and sport_id > 0:
        return F.col("sport_id") == F.lit(sport_id)
    return F.col("sport_id").isNull()


def typed_columns(fields: Sequence[Field], record: str = "record") -> list[Column]:
    return [extract(record, field_path(name), dtype).cast(dtype).alias(name) for name, dtype in fields]


def scoped_records(
    responses: DataFrame,
    dataset: str,
    request_filter: Column | None = None,
    record_years: Iterable[int] | None = None,
) -> DataFrame:
    """``response_id, record_index, record`` of one dataset, from the first accepted response per request.

    ``request_filter`` scopes requests (season, sport) before any body is
    parsed; ``record_years`` scopes records by their own ``season`` value, for
    listings where one request covers many seasons.
    """
    scoped = responses.where(F.col("dataset") == dataset)
    if request_filter is not None:
        scoped = scoped.where(request_filter)
    records = explode_records(first_accepted(scoped), keep=("response_id",))
    if record_years is not None:
        records = records.where(season_filter(parse_signed_int(json_text("record", "season")), record_years))
    return records


def extract_records(
    responses: DataFrame,
    dataset: str,
    fields: Sequence[Field],
    request_filter: Column | None = None,
    record_years: Iterable[int] | None = None,
) -> DataFrame:
    """The declared ``fields`` of the records in scope, as flat typed columns."""
    return scoped_records(responses, dataset, request_filter, record_years).select(*typed_columns(fields))


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct columns become flat ``parent<sep>child`` columns; arrays stay as they are.

    One projection generated by walking the schema, so Spark reads each leaf
    directly (and prunes the rest when the result is narrowed further).
    """
    def leaves(dtype: T.DataType, path: list[str]) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out: list[Column] = []
            for f in dtype.fields:
                out.extend(leaves(f.dataType, [*path, f.name]))
            return out
        column = F.col(path[0])
        for name in path[1:]:
            column = column.getField(name)
        return [column.alias(sep.join(path))]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols.extend(leaves(f.dataType, [f.name]))
    return df.select(*cols)


class SchemaConflict(TypeError):
    """Frames being appended disagree on a column's type."""


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, null-filling columns a frame lacks; repeats are kept.

    A column holding different types in different frames is refused rather
    than silently coerced (``unionByName`` would turn text and numbers into
    one type).
    """
    seen: dict[str, object] = {}
    for frame in frames:
        for f in frame.schema.fields:
            if f.name in seen and seen[f.name] != f.dataType:
                raise SchemaConflict(f"column {f.name!r} is {seen[f.name]} in one frame and {f.dataType} in another")
            seen.setdefault(f.name, f.dataType)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
