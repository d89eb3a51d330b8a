"""DuckDB SQL that states what each query returns, used to cross-check the Spark jobs.

Each ``NAME.sql`` file computes query ``NAME`` over DuckDB views named after
the tables (``box_log``, ``device_registry``, ...).  Files build on the common
table expressions of ``decoded_log.sql``; :func:`statement` joins the two.
"""

from __future__ import annotations

from importlib import resources

_BASE = "decoded_log"


def names() -> list[str]:
    """Names of the queries that have DuckDB SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != _BASE)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """A complete DuckDB statement for query ``name``."""
    base = _text(_BASE).strip()
    body = _text(name).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {base},\n{body[4:].lstrip()}"
    return f"WITH {base}\n{body}"
