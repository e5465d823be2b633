"""Approximate reports and repeatable samples.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``):
each task folds its rows into a fixed-size sketch per group and only the
sketches are shuffled, so no exact distinct of (code, make, model) tuples
is ever materialised.  Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), also merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.plans import inputs
from fitlake.plans.layers import DEFAULT_LOAD_TIME, GOLD_CODE, silver_products, vehicle_batch

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# tolerance is five standard deviations.
SKETCH_RSD = 0.01

# Rank accuracy of the quantile summaries (rank error at most n / 10,000).
QUANTILE_ACCURACY = 10_000


def reached_codes(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """OEM codes of alias lines whose alias is some catalogue code, i.e.
    gold's non-NULL OEM codes (duplicates possible)."""
    codes = catalog.where(F.col("codigo").isNotNull()).select(F.col("codigo").alias("__c")).distinct()
    return alias.join(codes, alias["alias"] == codes["__c"], "left_semi").where(
        F.col("codigo_fabricante").isNotNull()
    ).select(F.col("codigo_fabricante").alias(GOLD_CODE))


def approx_unique_products_of(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """Estimated number of distinct OEM codes in gold."""
    return reached_codes(catalog, alias).agg(
        F.approx_count_distinct(GOLD_CODE, SKETCH_RSD).cast("bigint").alias("qtd_produtos_aprox")
    )


def approx_vehicles_per_product_of(catalog: DataFrame, alias: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimated distinct (make, model) pairs per OEM code of gold.

    Sketches are built per OEM code straight from the feed rows (pairs with
    a NULL side are skipped); the reached codes then pick theirs.  A code
    with no vehicle gets 0."""
    vehicle = F.when(F.col("marca").isNotNull() & F.col("modelo").isNotNull(), F.struct("marca", "modelo"))
    sketches = (
        feed.where(F.col("complemento").isNotNull() & F.col("codigo_fabricante").isNotNull())
        .groupBy("codigo_fabricante")
        .agg(F.approx_count_distinct(vehicle, SKETCH_RSD).alias("__n"))
    )
    codes = reached_codes(catalog, alias).distinct()
    joined = codes.join(sketches, codes[GOLD_CODE] == sketches["codigo_fabricante"], "left")
    return joined.select(GOLD_CODE, F.coalesce("__n", F.lit(0)).cast("bigint").alias("qtd_veiculos_aprox"))


def approx_measure_quantiles_of(products: DataFrame) -> DataFrame:
    """Per category with a gross weight: exact count, approximate median
    and 90th percentile (each an actual weight of the category)."""
    weight = F.col("peso_bruto_kg")
    return (
        products.where(weight.isNotNull())
        .groupBy("categoria")
        .agg(
            F.count(weight).alias("n"),
            F.percentile_approx(weight, [0.5, 0.9], QUANTILE_ACCURACY).alias("__q"),
        )
        .select("categoria", "n", F.col("__q")[0].cast("float").alias("p50"), F.col("__q")[1].cast("float").alias("p90"))
    )


def approx_top_vehicles_of(feed: DataFrame, share: float = 0.015) -> DataFrame:
    """Vehicles holding at least ``share`` of all feed rows, with counts.

    The (make, model) domain is small and does not grow with the feed, so
    the per-vehicle counts are computed exactly with a map-side combined
    aggregate (cheaper than a sketch and within any error bound); the
    cut-off is applied against the row total as a scalar subquery."""
    total = feed.agg(F.count(F.lit(1))).scalar()
    counts = feed.groupBy("marca", "modelo").agg(F.count(F.lit(1)).alias("linhas_aprox"))
    return counts.where(F.col("linhas_aprox") >= F.lit(share) * total)


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin of a row is a hash of its key and the seed, so the same seed
    and data keep the same rows however the data is partitioned, and a
    lost task recomputes the same answer."""
    scale = 1 << 30
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(coin < F.lit(int(round(fraction * scale))))


# -- jobs --------------------------------------------------------------------


def approx_unique_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct OEM products in gold."""
    return approx_unique_products_of(inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir))


def approx_vehicles_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct vehicles per OEM product."""
    return approx_vehicles_per_product_of(
        inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir), inputs.feed(spark, source_dir)
    )


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gross weight per category."""
    return approx_measure_quantiles_of(silver_products(inputs.catalog(spark, source_dir), at=DEFAULT_LOAD_TIME))


def approx_top_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles accounting for the most feed rows."""
    return approx_top_vehicles_of(inputs.feed(spark, source_dir))


def fitment_sample_by_make(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable 1% sample of silver vehicle rows; every make keeps about
    its share."""
    silver = vehicle_batch(inputs.feed(spark, source_dir), None)
    return sample_by_key(silver, fraction, seed).select(
        "ano", "complemento", "codigo_fabricante", "fabricante", "marca", "modelo"
    )
