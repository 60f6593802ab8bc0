"""Jobs composed from the operators: the baseball curation and the order-items check.

Some jobs keep a reference statement of their result as SQL in a ``.sql``
file beside their module (standard SQL over the input tables as views);
:func:`sql_text` reads one.
"""

from __future__ import annotations

from pathlib import Path
from types import ModuleType


def sql_text(module: ModuleType, name: str) -> str:
    """The reference SQL ``<name>.sql`` kept beside ``module``."""
    return (Path(module.__file__).parent / f"{name}.sql").read_text()
