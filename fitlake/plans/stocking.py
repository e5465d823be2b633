"""What a shop should stock first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.plans import inputs
from fitlake.plans.layers import GOLD_ALIAS
from fitlake.session import checkpoint_root

VEHICLE = ["veiculo_marca", "veiculo_modelo", "veiculo_ano"]
PLACES = "produto_categoria string, posicao bigint, produto_codigo_alias string, novos bigint, cobertos bigint"
#: Vehicle numbers of 8 bytes that may go to every task: 8 MB.
SENT_TO_ALL = 1_000_000


def starter_list_of(fits: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` items per category that together fit many vehicles.

    ``fits`` has a category, a catalogue code and a vehicle (make, model,
    year) in each row; rows with a NULL do not count, repeated ones count once.
    Place by place, the item that fits most vehicles without a chosen item
    comes next, the smallest code first among equals.

    An item holds the vehicles still to cover as an array, which makes, models
    and years bound.  Each place takes one pass over the items left; covered
    vehicles leave the arrays, and items without any leave the table."""
    spark = fits.sparkSession
    checkpoint_root(spark)
    rows = fits.select("produto_categoria", GOLD_ALIAS, *VEHICLE).dropna()
    numbers = rows.select(*VEHICLE).distinct().withColumn("vehicle", F.monotonically_increasing_id()).checkpoint()
    numbered = rows.join(numbers, VEHICLE).select("produto_categoria", GOLD_ALIAS, "vehicle")
    items = numbered.groupBy("produto_categoria", GOLD_ALIAS).agg(F.sort_array(F.collect_set("vehicle")).alias("left"))
    # Of items that fit the same vehicles, only the smallest code can get a place.
    items = items.groupBy("produto_categoria", "left").agg(F.min(GOLD_ALIAS).alias(GOLD_ALIAS)).checkpoint()
    total = items.select("produto_categoria", F.explode("left").alias("vehicle")).groupBy("produto_categoria").agg(
        F.count_distinct("vehicle").alias("total")
    )
    covered = items.select("produto_categoria", F.lit(0).cast("long").alias("cobertos")).distinct()
    places = [spark.createDataFrame([], PLACES)]
    for place in range(1, k + 1):
        best = items.groupBy("produto_categoria").agg(F.min(F.struct((-F.size("left")).alias("n"), GOLD_ALIAS, "left")).alias("best"))
        chosen = best.join(covered, "produto_categoria").select(
            "produto_categoria", F.lit(place).cast("long").alias("posicao"), f"best.{GOLD_ALIAS}", (-F.col("best.n")).cast("long").alias("novos"),
            (F.col("cobertos") - F.col("best.n")).alias("cobertos"), F.col("best.left").alias("taken"),
        ).checkpoint()
        sent = chosen.agg(F.sum("novos")).first()[0]
        if sent is None:
            break
        places.append(chosen.drop("taken"))
        covered = chosen.select("produto_categoria", "cobertos")
        taken = chosen.select("produto_categoria", "taken")
        rest = items.join(F.broadcast(taken) if sent <= SENT_TO_ALL else taken, "produto_categoria")
        items = rest.select("produto_categoria", GOLD_ALIAS, F.array_except("left", "taken").alias("left")).where(F.size("left") > 0).checkpoint()
    return reduce(DataFrame.unionByName, places).join(total, "produto_categoria")


def stock_starter_list(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The few catalogue items per category that together fit the most
    vehicles, for a shop with little shelf space."""
    return starter_list_of(inputs.gold_parts(spark, source_dir).tuples(["produto_categoria", GOLD_ALIAS], VEHICLE), k)
