"""Key helpers: deterministic ordering, hot-key spreading and seeded hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def asc(name: str) -> str:
    """SQL sort item: ascending with NULL lowest."""
    return f"{quote(name)} ASC NULLS FIRST"


def desc(name: str) -> str:
    """SQL sort item: descending with NULL last, so NULL never wins."""
    return f"{quote(name)} DESC NULLS LAST"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (SQL sort items).

    ``order`` must be a total order over the rows that matter (callers append
    every remaining output column as a tie-break), so the result does not
    depend on input order and repeated runs agree.  NULL keys form one group.

    Spark plans ``row_number() = 1`` with a partial WindowGroupLimit before
    the shuffle, so a hot key is already cut to one row per map task.  The
    window is one SQL expression, which keeps plan construction cheap for
    wide tie-breaks.
    """
    spec = (
        f"row_number() OVER (PARTITION BY {', '.join(quote(k) for k in keys)} "
        f"ORDER BY {', '.join(order)}) AS _rn"
    )
    return df.selectExpr("*", spec).where("_rn = 1").drop("_rn")


def tie_break(columns: Sequence[str]) -> list[str]:
    """Ascending, NULL-lowest sort items over ``columns`` for deterministic ties."""
    return [asc(c) for c in columns]


def spread_null_key(key: Column | str, *spread: Column | str) -> Column:
    """Join key that is ``key`` itself, or a unique surrogate when ``key`` is NULL.

    A NULL key never matches in an equi-join, yet a hash shuffle sends every
    NULL-keyed row to the same task.  Replacing NULL by a value derived from
    ``spread`` (for example the match id) spreads those rows over all tasks.
    The surrogate starts with a control character no stored key uses, and
    callers must still mask the joined columns for rows whose key is NULL.
    """
    parts = [F.coalesce(_col(s).cast("string"), F.lit("")) for s in spread]
    return F.when(_col(key).isNull(), F.concat(F.lit("\u0000"), F.concat_ws("\u0001", *parts))).otherwise(
        _col(key)
    )


def seeded_md5(seed: str, *cols: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed + ':' + value`` (values joined by ':')."""
    return F.md5(F.concat_ws(":", F.lit(seed), *[_col(c).cast("string") for c in cols]))
