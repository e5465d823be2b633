"""Checks over the catalogue lines (``catalog_rows``) and measurements:
unreadable values, attribute coverage and slugs, conflicting values, line
fingerprints, per-workbook summaries and the report-layer rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.functions.keys import surrogate_key
from fitlake.functions.numbers import parse_decimal, round_half_away, strip_edges
from fitlake.functions.text import slug_col
from fitlake.plans import inputs
from fitlake.plans.layers import DEFAULT_LOAD_TIME, PRODUCT_KEYS, silver_products

LINE_COLUMNS = [*PRODUCT_KEYS, "nome_atributo", "valor_atributo"]

# Attribute names whose values are measurements, as written in the catalogue.
MEASURE_NAMES = [
    "Altura (cm)",
    "Comprimento (cm)",
    "Largura (cm)",
    "Número de Espirais",
    "Peso Bruto (kg)",
    "Peso Líquido (kg)",
]


def is_measure(name_col: str = "nome_atributo"):
    return F.col(name_col).isin(*MEASURE_NAMES)


def unreadable_flag():
    """A measurement line whose value is present but does not parse."""
    value = F.col("valor_atributo")
    present = value.isNotNull() & (strip_edges(value) != "")
    return is_measure() & present & parse_decimal(value).isNull()


def unparsable_measures_of(catalog: DataFrame) -> DataFrame:
    """Measurement lines with a present but unreadable value."""
    return catalog.where(unreadable_flag()).select("arquivo", "nome_sku", "codigo", "nome_atributo", "valor_atributo")


def measure_value_parse_of(catalog: DataFrame) -> DataFrame:
    """Every distinct raw measurement value with its parse under the
    decimal-comma rule and under the thousands-dot rule."""
    values = (
        catalog.where(is_measure() & F.col("valor_atributo").isNotNull())
        .groupBy("valor_atributo")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    return values.select(
        "valor_atributo",
        "linhas",
        parse_decimal("valor_atributo").alias("valor_virgula"),
        parse_decimal("valor_atributo", thousands=".").alias("valor_milhar"),
    )


def attribute_name_slugs_of(catalog: DataFrame) -> DataFrame:
    """Each attribute name, its column slug and whether the slug clashes
    with another name's or is empty."""
    names = catalog.where(F.col("nome_atributo").isNotNull()).groupBy("nome_atributo").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    slugged = names.withColumn("slug", slug_col("nome_atributo"))
    per_slug = slugged.groupBy("slug").agg(F.count(F.lit(1)).alias("__names"))
    joined = slugged.join(per_slug, "slug")
    return joined.select(
        "nome_atributo", "slug", "linhas", ((F.col("__names") > 1) | (F.col("slug") == "")).alias("conflito")
    )


def conflicting_attribute_values_of(catalog: DataFrame) -> DataFrame:
    """Product attributes with two or more distinct values, and the value
    silver keeps (the smallest)."""
    return (
        catalog.where(F.col("nome_atributo").isNotNull())
        .groupBy(*PRODUCT_KEYS, "nome_atributo")
        .agg(F.count_distinct("valor_atributo").alias("valores"), F.min("valor_atributo").alias("escolhido"))
        .where(F.col("valores") >= 2)
    )


def attribute_coverage_of(catalog: DataFrame) -> DataFrame:
    """Per attribute name: products carrying it, those whose silver cell is
    non-NULL, lines and unreadable lines."""
    lines = catalog.where(F.col("nome_atributo").isNotNull())
    per_product = lines.groupBy(*PRODUCT_KEYS, "nome_atributo").agg(
        F.min("valor_atributo").alias("__cell"),
        F.count(F.lit(1)).alias("__lines"),
        F.count(F.when(unreadable_flag(), 1)).alias("__bad"),
    )
    cell_value = F.when(is_measure(), parse_decimal("__cell").cast("string")).otherwise(F.col("__cell"))
    return per_product.groupBy("nome_atributo").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count(cell_value).alias("com_valor"),
        F.sum("__lines").cast("bigint").alias("linhas"),
        F.sum("__bad").cast("bigint").alias("invalidas"),
    )


def catalog_line_fingerprints_of(catalog: DataFrame) -> DataFrame:
    """Distinct catalogue lines (file excluded) with a collision-free
    content hash and their number of occurrences."""
    counted = catalog.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("ocorrencias"))
    return counted.select(*LINE_COLUMNS, surrogate_key(LINE_COLUMNS).alias("hash_linha"), "ocorrencias")


def catalog_workbook_summary_of(catalog: DataFrame) -> DataFrame:
    """Per workbook: lines, products, attributes, lines without code or
    attribute, unreadable measurements and repeated lines."""
    all_cols = ["arquivo", *LINE_COLUMNS]
    base = catalog.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(F.struct(*PRODUCT_KEYS)).alias("produtos"),
        F.count_distinct("nome_atributo").alias("atributos"),
        F.count(F.when(F.col("codigo").isNull(), 1)).alias("sem_codigo"),
        F.count(F.when(F.col("nome_atributo").isNull(), 1)).alias("sem_atributo"),
        F.count(F.when(unreadable_flag(), 1)).alias("invalidas"),
    )
    distinct_lines = catalog.select(*all_cols).distinct().groupBy("arquivo").agg(F.count(F.lit(1)).alias("__d"))
    joined = base.join(distinct_lines, "arquivo")
    return joined.select(
        "arquivo", "linhas", "produtos", "atributos", "sem_codigo", "sem_atributo", "invalidas",
        (F.col("linhas") - F.col("__d")).alias("repetidas"),
    )


def round_measures_of(products: DataFrame) -> DataFrame:
    """Weights and coil counts rounded to one place, as 32-bit floats."""
    rounded = {c: round_half_away(c, 1) for c in ["peso_bruto_kg", "peso_liquido_kg", "numero_de_espirais"] if c in products.columns}
    return products.withColumns(rounded).select(*PRODUCT_KEYS, "peso_bruto_kg", "peso_liquido_kg", "numero_de_espirais")


def measure_stats_of(products: DataFrame) -> DataFrame:
    """Per category: products, products with a gross weight, weight
    min/max/mean and mean height (means of the 32-bit values in double)."""
    return products.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count("peso_bruto_kg").alias("com_peso"),
        F.min("peso_bruto_kg").alias("peso_min"),
        F.max("peso_bruto_kg").alias("peso_max"),
        F.avg(F.col("peso_bruto_kg").cast("double")).alias("peso_medio"),
        F.avg(F.col("altura_cm").cast("double")).alias("altura_medio"),
    )


def products_without_alias_of(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """Products whose code is NULL or equals no alias exactly."""
    products = catalog.select(*PRODUCT_KEYS).distinct()
    aliases = alias.where(F.col("alias").isNotNull()).select(F.col("alias").alias("__a")).distinct()
    return products.join(aliases, products["codigo"] == aliases["__a"], "left_anti")


def orphan_aliases_of(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """Alias lines matching no catalogue code, flagging near matches
    (equal after trimming and case folding)."""
    from fitlake.functions.text import fold_col

    codes = catalog.where(F.col("codigo").isNotNull()).select(F.col("codigo").alias("__c")).distinct()
    lines = alias.where(F.col("alias").isNotNull()).groupBy("alias", "codigo_fabricante").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    orphans = lines.join(codes, lines["alias"] == codes["__c"], "left_anti")
    folded_codes = codes.select(fold_col("__c").alias("__f")).distinct()
    flagged = orphans.withColumn("__f", fold_col("alias"))
    near = flagged.join(folded_codes.withColumnRenamed("__f", "__g"), F.col("__f") == F.col("__g"), "left")
    return near.select("alias", "codigo_fabricante", "linhas", F.col("__g").isNotNull().alias("quase"))


# -- jobs --------------------------------------------------------------------


def unparsable_measures(spark: SparkSession, source_dir: str, lake: str | None = None) -> DataFrame:
    """Quarantine measurement lines that cannot be read as numbers, into
    their own table."""
    from fitlake.plans.pipeline import lake_root
    from fitlake.sources.tables import overwrite_table

    lake = lake or lake_root(spark, source_dir)
    bad = unparsable_measures_of(inputs.catalog(spark, source_dir))
    return overwrite_table(bad, "catalog_unparsable_measures", f"{lake}/quarantine/unparsable_measures")


def measure_value_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every raw measurement value parses under both rules."""
    return measure_value_parse_of(inputs.catalog(spark, source_dir))


def attribute_name_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute names, their column slugs and slug clashes."""
    return attribute_name_slugs_of(inputs.catalog(spark, source_dir))


def conflicting_attribute_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product attributes given two or more different values."""
    return conflicting_attribute_values_of(inputs.catalog(spark, source_dir))


def attribute_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, filled cells, lines and unreadable lines per attribute."""
    return attribute_coverage_of(inputs.catalog(spark, source_dir))


def catalog_line_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content hash and occurrences of every distinct catalogue line."""
    return catalog_line_fingerprints_of(inputs.catalog(spark, source_dir))


def catalog_workbook_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest summary per catalogue workbook."""
    return catalog_workbook_summary_of(inputs.catalog(spark, source_dir))


def round_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver weights and coil counts rounded to one decimal place."""
    return round_measures_of(silver_products(inputs.catalog(spark, source_dir), at=DEFAULT_LOAD_TIME))


def measure_stats_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and height statistics per product category."""
    return measure_stats_of(silver_products(inputs.catalog(spark, source_dir), at=DEFAULT_LOAD_TIME))


def products_without_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products that no alias line resolves."""
    return products_without_alias_of(inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir))


def orphan_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias lines that match no catalogue code."""
    return orphan_aliases_of(inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir))



def catalog_code_collisions_of(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """Catalogue codes that differ from another code only by case or edge
    white space, with the alias lines each exact spelling reaches.

    The normal form is computed once per distinct code (a small helper run
    on executors); grouping by it finds the spellings that collide."""
    from fitlake.functions.text import fold_col

    codes = catalog.where(F.col("codigo").isNotNull()).select("codigo").distinct()
    folded = codes.withColumn("forma", fold_col("codigo"))
    spellings = folded.groupBy("forma").agg(F.count(F.lit(1)).alias("grafias"))
    colliding = folded.join(spellings.where(F.col("grafias") >= 2), "forma")
    lines = alias.where(F.col("alias").isNotNull()).groupBy("alias").agg(F.count(F.lit(1)).alias("linhas_alias"))
    joined = colliding.join(lines, colliding["codigo"] == lines["alias"], "left")
    return joined.select(
        "codigo", "forma", "grafias", F.coalesce("linhas_alias", F.lit(0)).cast("bigint").alias("linhas_alias")
    )


def catalog_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue codes that collide after trimming and case folding."""
    return catalog_code_collisions_of(inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir))
