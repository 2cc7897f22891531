"""Plain SQL statements of what several jobs compute, written for DuckDB.

They state each result independently of the Spark plan (candidate pairs and
row numbers instead of the as-of join, for instance), so tests can compare the
two over the same tables registered as views under their own names.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this package; ``{{other}}`` in it stands for the result of another statement."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda found: f"(\n{load_sql(found[1])}\n)", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
