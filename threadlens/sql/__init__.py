"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file is one SELECT over the tables registered as views
under their own names (``silver_tweet``, ``page_lines``, ...).  The SQL is
the plain, pairwise definition of a result; the Spark code computes the
same result another way (pre-aggregated, salted, streamed), and the tests
compare the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
