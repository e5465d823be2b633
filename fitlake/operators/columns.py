"""Schema-level operators: load stamps, slugged and prefixed column names,
constant tags.  Each renames or adds columns in a single projection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.functions.text import slugify


def stamp(df: DataFrame, name: str = "dt_insert", at: datetime | None = None) -> DataFrame:
    """Add a load-time column: ``at`` when given (repeatable runs), else the
    query's single current timestamp."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def slug_names(names: list[str], sep: str = "_") -> list[str]:
    """Slug every name; raise naming the clashing originals on a clash or
    an empty slug."""
    seen: dict[str, str] = {}
    out = []
    for name in names:
        slug = slugify(name, sep)
        if not slug:
            raise ValueError(f"column name {name!r} has an empty slug")
        if slug in seen:
            raise ValueError(
                f"column names {seen[slug]!r} and {name!r} both slug to {slug!r}"
            )
        seen[slug] = name
        out.append(slug)
    return out


def slug_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Rename every column to its lower-case ASCII slug (one projection)."""
    return df.toDF(*slug_names(df.columns, sep))


def prefix_columns(df: DataFrame, prefix: str, sep: str = "_") -> DataFrame:
    """Prefix every column with ``prefix`` so join outputs cannot clash."""
    return df.toDF(*[f"{prefix}{sep}{c}" for c in df.columns])


def tag(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, e.g. ``tag(df, candidate_name='team-a')``."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})
