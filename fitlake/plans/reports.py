"""Reports over the gold compatibility table.

Every ``count_*``/``top_*`` operator takes any DataFrame with gold's column
names.  Given the full gold table (as the warehouse job does) or the
reduced distinct tuples of ``GoldParts.tuples`` (as the jobs below do),
they return the same answer: each one only groups and counts distinct
values.  "Product" means the OEM code, ``produto_codigo_original_fabricante``.

Jobs take ``(spark, source_dir)`` and read the raw tables from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.operators.aggregates import column_maxima, count_distinct_by, top_k_with_ties, top_one
from fitlake.plans import inputs
from fitlake.plans.layers import GOLD_ALIAS, GOLD_CODE

MARCA = "veiculo_marca"
MODELO = "veiculo_modelo"
ANO = "veiculo_ano"
COMPLEMENTO = "veiculo_complemento"


# -- the five questions -----------------------------------------------------


def count_unique_products(gold: DataFrame) -> DataFrame:
    """Distinct non-NULL OEM codes (one row ``qtd_produtos``)."""
    return gold.agg(F.count_distinct(GOLD_CODE).alias("qtd_produtos"))


def count_products_per_category(gold: DataFrame) -> DataFrame:
    """Distinct OEM codes per category; categories with none give 0."""
    return count_distinct_by(gold, ["produto_categoria"], GOLD_CODE, "qtd_produto")


def count_vehicles_per_product(gold: DataFrame) -> DataFrame:
    """Distinct (make, model) pairs, both non-NULL, per non-NULL OEM code;
    highest first, then by code."""
    counts = count_distinct_by(gold.where(F.col(GOLD_CODE).isNotNull()), [GOLD_CODE], [MARCA, MODELO], "qtd_veiculos")
    return counts.orderBy(F.col("qtd_veiculos").desc(), F.col(GOLD_CODE).asc())


def products_per_vehicle(gold: DataFrame) -> DataFrame:
    """Distinct OEM codes per (make, model) over rows with a make."""
    return count_distinct_by(gold.where(F.col(MARCA).isNotNull()), [MARCA, MODELO], GOLD_CODE, "qtd_produtos")


def products_per_year(gold: DataFrame) -> DataFrame:
    """Distinct OEM codes per model year over rows with a make."""
    return count_distinct_by(gold.where(F.col(MARCA).isNotNull()), [ANO], GOLD_CODE, "qtd_produtos")


def top_vehicle_of(gold: DataFrame) -> DataFrame:
    """The (make, model) with most OEM codes; ties to the smallest make,
    then model, NULL model last."""
    best = top_one(products_per_vehicle(gold), "qtd_produtos", [F.col(MARCA).asc(), F.col(MODELO).asc_nulls_last()])
    return best.select(F.col(MARCA).alias("marca"), F.col(MODELO).alias("modelo"), "qtd_produtos")


def top_vehicle_as_written_of(gold: DataFrame) -> DataFrame:
    """Independent maxima of make, model and count over the per-vehicle
    counts; the three values may come from different vehicles."""
    return column_maxima(products_per_vehicle(gold), [MARCA, MODELO, "qtd_produtos"], ["marca", "modelo", "qtd_produtos"])


def top_year_of(gold: DataFrame) -> DataFrame:
    """The model year with most OEM codes; ties to the smallest year, NULL last."""
    return top_one(products_per_year(gold), "qtd_produtos", [F.col(ANO).asc_nulls_last()]).select(ANO, "qtd_produtos")


def top_year_as_written_of(gold: DataFrame) -> DataFrame:
    """The latest year beside the highest per-year count, independently."""
    return column_maxima(products_per_year(gold), [ANO, "qtd_produtos"])


# -- further gold reports ---------------------------------------------------


def top_vehicles_k_of(gold: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles ranked by distinct OEM codes; rank <= k, boundary ties kept."""
    counts = products_per_vehicle(gold).select(
        F.col(MARCA).alias("marca"), F.col(MODELO).alias("modelo"), "qtd_produtos"
    )
    return top_k_with_ties(counts, "qtd_produtos", k).select("marca", "modelo", "qtd_produtos", "posicao")


def top_products_by_vehicle_count_of(gold: DataFrame, k: int = 20) -> DataFrame:
    """OEM codes ranked by distinct vehicles; rank <= k, boundary ties kept."""
    counts = count_distinct_by(gold.where(F.col(GOLD_CODE).isNotNull()), [GOLD_CODE], [MARCA, MODELO], "qtd_veiculos")
    return top_k_with_ties(counts, "qtd_veiculos", k).select(GOLD_CODE, "qtd_veiculos", "posicao")


def parts_per_make_of(gold: DataFrame) -> DataFrame:
    """Per make: distinct OEM codes, catalogue items and models."""
    return (
        gold.where(F.col(MARCA).isNotNull())
        .groupBy(MARCA)
        .agg(
            F.count_distinct(GOLD_CODE).alias("codigos_oem"),
            F.count_distinct(GOLD_ALIAS).alias("itens"),
            F.count_distinct(MODELO).alias("modelos"),
        )
    )


def parts_per_vehicle_variant_of(gold: DataFrame) -> DataFrame:
    """Distinct OEM codes per (make, model, year, variant) over matched rows
    (a matched row always has a variant token)."""
    matched = gold.where(F.col(COMPLEMENTO).isNotNull())
    return count_distinct_by(matched, [MARCA, MODELO, ANO, COMPLEMENTO], GOLD_CODE, "codigos_oem")


def parts_per_year_and_make_of(gold: DataFrame) -> DataFrame:
    """Distinct OEM codes per (year, make) over rows with a make."""
    return count_distinct_by(gold.where(F.col(MARCA).isNotNull()), [ANO, MARCA], GOLD_CODE, "codigos_oem")


def fitment_year_span_of(gold: DataFrame) -> DataFrame:
    """Per OEM code: first and last model year it fits and distinct years."""
    return (
        gold.where(F.col(GOLD_CODE).isNotNull())
        .groupBy(GOLD_CODE)
        .agg(
            F.min(ANO).alias("ano_min"),
            F.max(ANO).alias("ano_max"),
            F.count_distinct(ANO).alias("anos"),
        )
    )


def products_per_manufacturer_of(gold: DataFrame) -> DataFrame:
    """Per part manufacturer: distinct OEM codes and distinct vehicles."""
    return gold.groupBy("produto_fabricante").agg(
        F.count_distinct(GOLD_CODE).alias("codigos_oem"),
        F.count_distinct(MARCA, MODELO).alias("veiculos"),
    )


def vehicle_parts_index_of(gold: DataFrame) -> DataFrame:
    """Per (make, model, year, catalogue item): distinct variants and OEM codes."""
    return (
        gold.where(F.col(MARCA).isNotNull())
        .groupBy(MARCA, MODELO, ANO, GOLD_ALIAS)
        .agg(
            F.count_distinct(COMPLEMENTO).alias("variantes"),
            F.count_distinct(GOLD_CODE).alias("codigos_oem"),
        )
    )


def product_fitment_list_of(gold: DataFrame) -> DataFrame:
    """Per OEM code, the distinct (make, model, year) it fits as one array
    sorted by make, model, year (NULLs last); empty when none.

    The array of one code is bounded by the vehicle domain (makes x models
    x years), which does not grow with the feed."""
    order_key = F.struct(
        F.col(MARCA).alias("marca"),
        F.col(MODELO).isNull().alias("modelo_nulo"),
        F.col(MODELO).alias("modelo"),
        F.col(ANO).isNull().alias("ano_nulo"),
        F.col(ANO).alias("ano"),
    )
    collected = (
        gold.where(F.col(GOLD_CODE).isNotNull())
        .groupBy(GOLD_CODE)
        .agg(F.collect_set(F.when(F.col(MARCA).isNotNull(), order_key)).alias("__v"))
    )
    veiculos = F.transform(
        F.sort_array("__v"), lambda v: F.struct(v["marca"].alias("marca"), v["modelo"].alias("modelo"), v["ano"].alias("ano"))
    )
    return collected.select(GOLD_CODE, veiculos.alias("veiculos")).withColumn(
        "n_veiculos", F.size("veiculos").cast("bigint")
    )


# -- jobs --------------------------------------------------------------------


def unique_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct OEM products does gold hold?"""
    return count_unique_products(inputs.gold_parts(spark, source_dir).tuples())


def products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct OEM products per product category, empty categories kept."""
    return count_products_per_category(inputs.gold_parts(spark, source_dir).tuples(["produto_categoria"]))


def vehicles_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct vehicles (make and model) each OEM product fits, highest first."""
    return count_vehicles_per_product(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO]))


def top_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle with the most compatible OEM products."""
    return top_vehicle_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO]))


def top_vehicle_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Independent maxima of make, model and count over the per-vehicle counts."""
    return top_vehicle_as_written_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO]))


def top_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model year with the most compatible OEM products."""
    return top_year_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, ANO]))


def top_year_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest year beside the highest per-year count, taken independently."""
    return top_year_as_written_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, ANO]))


def top_vehicles_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top-k vehicles by distinct compatible OEM products, ties included."""
    return top_vehicles_k_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO]), k)


def top_products_by_vehicle_count(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Top-k OEM products by distinct vehicles, ties included."""
    return top_products_by_vehicle_count_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO]), k)


def parts_per_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compatible products, catalogue items and models per vehicle make."""
    return parts_per_make_of(inputs.gold_parts(spark, source_dir).tuples([GOLD_ALIAS], [MARCA, MODELO]))


def parts_per_vehicle_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compatible OEM products per (make, model, year, variant)."""
    parts = inputs.gold_parts(spark, source_dir)
    return parts_per_vehicle_variant_of(parts.tuples([], [MARCA, MODELO, ANO, COMPLEMENTO]))


def parts_per_year_and_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compatible OEM products per (model year, make)."""
    return parts_per_year_and_make_of(inputs.gold_parts(spark, source_dir).tuples([], [ANO, MARCA]))


def fitment_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span of model years each OEM product fits."""
    return fitment_year_span_of(inputs.gold_parts(spark, source_dir).tuples([], [ANO]))


def products_per_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """OEM products and fitted vehicles per catalogue part manufacturer."""
    parts = inputs.gold_parts(spark, source_dir)
    return products_per_manufacturer_of(parts.tuples(["produto_fabricante"], [MARCA, MODELO]))


def vehicle_parts_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts-finder lookup: catalogue items fitting each (make, model, year)."""
    parts = inputs.gold_parts(spark, source_dir)
    return vehicle_parts_index_of(parts.tuples([GOLD_ALIAS], [MARCA, MODELO, ANO, COMPLEMENTO]))


def product_fitment_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted vehicle list per OEM product, for catalogue pages."""
    return product_fitment_list_of(inputs.gold_parts(spark, source_dir).tuples([], [MARCA, MODELO, ANO]))


def products_without_fitment(spark: SparkSession, source_dir: str) -> DataFrame:
    """(catalogue item, OEM code) pairs of gold that no vehicle fits."""
    parts = inputs.gold_parts(spark, source_dir)
    pairs = parts.product_side([GOLD_ALIAS]).where(F.col(GOLD_CODE).isNotNull())
    codes = parts.vehicle_side([]).where(F.col("__code").isNotNull())
    return pairs.join(codes, pairs[GOLD_CODE] == codes["__code"], "left_anti")


def gold_fanout_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows per catalogue code, from counts instead of the fan-out.

    For a code c with P(c) products: rows = P(c) x sum over its alias lines
    of max(1, vehicles of the line's OEM code), or P(c) with no alias line.
    Vehicles per OEM code are counted on distinct silver keys.
    """
    from fitlake.plans.layers import PRODUCT_KEYS, VEHICLE_KEY, exploded_feed

    catalog = inputs.catalog(spark, source_dir)
    alias = inputs.aliases(spark, source_dir)
    feed = inputs.feed(spark, source_dir)
    products = catalog.select(*PRODUCT_KEYS).distinct().groupBy("codigo").agg(F.count(F.lit(1)).alias("__p"))
    keys = exploded_feed(feed).select(*VEHICLE_KEY).distinct()
    per_code = keys.where(F.col("codigo_fabricante").isNotNull()).groupBy("codigo_fabricante").agg(
        F.count(F.lit(1)).alias("__nv")
    )
    lines = alias.groupBy("alias", "codigo_fabricante").agg(F.count(F.lit(1)).alias("__m"))
    lines = lines.join(per_code, "codigo_fabricante", "left").select(
        "alias",
        "codigo_fabricante",
        (F.col("__m") * F.greatest(F.coalesce("__nv", F.lit(0)), F.lit(1))).alias("__rows"),
    )
    per_alias = lines.where(F.col("alias").isNotNull()).groupBy("alias").agg(
        F.sum("__rows").alias("__r"), F.count_distinct("codigo_fabricante").alias("codigos_oem")
    )
    joined = products.join(per_alias, products["codigo"] == per_alias["alias"], "left")
    fanout = joined.select(
        F.col("codigo").alias(GOLD_ALIAS),
        (F.col("__p") * F.coalesce("__r", F.lit(1))).cast("bigint").alias("linhas"),
        F.coalesce("codigos_oem", F.lit(0)).cast("bigint").alias("codigos_oem"),
    )
    total = fanout.agg(F.sum("linhas")).scalar()
    return fanout.withColumn("fracao", (F.col("linhas") / total).cast("double"))


def category_vehicle_coverage_of(gold: DataFrame) -> DataFrame:
    """Per product category: distinct vehicles (make and model, both
    non-NULL) fitted by some product of the category, and distinct OEM
    codes; categories with none give 0."""
    return gold.groupBy("produto_categoria").agg(
        F.count_distinct(MARCA, MODELO).alias("veiculos"),
        F.count_distinct(GOLD_CODE).alias("codigos_oem"),
    )


def category_vehicle_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many vehicles each product category covers."""
    parts = inputs.gold_parts(spark, source_dir)
    return category_vehicle_coverage_of(parts.tuples(["produto_categoria"], [MARCA, MODELO]))
