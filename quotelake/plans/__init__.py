"""Composed jobs: each takes a session and input folder and returns a DataFrame or runs a refresh.

Next to several jobs lies a ``NAME.sql`` file: the same result written in plain SQL
(DuckDB dialect, window-and-join form) over the input tables registered as views. The
tests run both and compare them; ``reference_sql`` returns that text.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose result equals another job's, so they share its statement: streaming and
# stored-table jobs that end where the batch dataset does.
SAME_RESULT = {
    "store_stock_kpi": "stock_kpi",
    "store_crypto_kpi": "crypto_kpi",
    "merge_daily_summaries": "stock_volatility",
}


def reference_sql(name: str) -> str:
    """The plain-SQL statement of job ``name`` over the input tables."""
    name = SAME_RESULT.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    own = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(SAME_RESULT))
