"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and one job that applies it to a
folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``).
Nothing else in the library imports this package.

Words, wherever a module counts them, are runs of characters other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
