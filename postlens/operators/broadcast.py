"""Size-checked use of small lookup tables.

Lookups (places, word lists, tracking rules) are small, but they come from
files a user can grow, so they are read only after their size has been
checked against a bound, and a broadcast of them relies on that proof.
Beyond the bound an error names the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__lookup_key"

# Largest lookup (distinct values) that is embedded as a hash set in the plan.
MAX_SET_VALUES = 200_000


class LookupTooLarge(ValueError):
    """A lookup table is above the bound for holding it in every task."""


def lookup_values(df: DataFrame, col: str, max_values: int = MAX_SET_VALUES) -> list:
    """The distinct values of a small lookup column, checked against ``max_values``.

    Used with ``Column.isin``: above ten values Catalyst plans the test as a
    hash-set lookup (``InSet``), so each probe costs O(1) whatever the list
    size.  The values are shipped inside the plan, like a broadcast.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    rows = values.limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise LookupTooLarge(f"lookup column {col!r} has more than {max_values} values")
    return sorted(r[0] for r in rows)


def lookup_rows(df: DataFrame, *cols: str, max_rows: int | None = MAX_SET_VALUES) -> list[tuple]:
    """All rows of a small lookup projected to ``cols``, in one bounded job.

    Raises when the lookup holds more than ``max_rows`` rows; a caller that
    got rows back therefore also holds a proven size bound for broadcasting
    the same table.  ``None`` lifts the bound, for streams, which have no other
    way than to carry the lookup in their plan.
    """
    if max_rows is None:
        return [tuple(r) for r in df.select(*cols).collect()]
    rows = df.select(*cols).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"lookup table has more than {max_rows} rows")
    return [tuple(r) for r in rows]


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    Planned as a broadcast join on a constant key, so ``df`` is never
    shuffled; it works for batch and streaming ``df`` alike.
    """
    return (df.withColumn(_KEY, F.lit(0))
            .join(F.broadcast(row.withColumn(_KEY, F.lit(0))), _KEY)
            .drop(_KEY))
