"""Skew-aware equi-joins.

The compatibility feed concentrates about a tenth of its rows on one
universal OEM code, and any key may hold a much larger share.  A plain left
outer join hash-partitions both sides on the key, so every row of a hot key
lands in one task; adaptive execution can split a skewed partition only on
the side whose rows may be duplicated without changing the answer, which
for a left outer join is the left side, not the right side.

``attach_matches`` therefore writes the left outer join as

* an inner join, where adaptive execution may split a hot partition on
  either side, plus
* the left rows with no partner, found with a left anti join against the
  distinct right keys (one row per key, so the right side cannot be hot;
  NULL keys never match and are kept, and a hot left partition of an anti
  join can be split), padded with NULL right columns.

The union has exactly the rows of the left outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.sources.tables import tasks_for


def resolve_alias(
    df: DataFrame,
    lookup: DataFrame,
    code_col: str,
    alias_col: str,
    canonical_col: str,
    out: str,
) -> DataFrame:
    """Left join ``df.code_col == lookup.alias_col`` adding only
    ``lookup.canonical_col`` as ``out``.  Keys compare exactly; a NULL code
    or no alias gives NULL; an alias listed twice repeats the row.  Skew on
    either side can be split (see ``attach_matches``)."""
    right = lookup.select(F.col(alias_col).alias("__alias"), F.col(canonical_col).alias(out))
    return attach_matches(df, right, code_col, "__alias")


def attach_matches(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left outer one-to-many equi-join that keeps every right column
    except ``right_key`` (equal to ``left_key`` when matched).

    Written as inner join + unmatched rows so a hot key on the right side
    can be split by adaptive skew handling (see module docstring).  A large
    right side is dealt to more tasks than usual, which sort it in memory.
    """
    right_cols = [c for c in right.columns if c != right_key]
    renamed = right.withColumnRenamed(right_key, "__rk")
    tasks = tasks_for(right)
    if tasks > int(right.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        renamed = renamed.repartition(tasks, "__rk")
    matched = left.join(renamed, left[left_key] == renamed["__rk"], "inner").drop("__rk")

    keys = right.select(F.col(right_key).alias("__rk")).where(F.col("__rk").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["__rk"], "left_anti")
    padding = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    return matched.select(*left.columns, *right_cols).unionByName(unmatched.select(*left.columns, *padding))
