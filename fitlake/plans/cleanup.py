"""Jobs that say what to mend or complete in the catalogue: duplicate
products, wrong or unclean aliases, vehicles without parts, and lines that
get lost on their way to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.functions.numbers import strip_edges
from fitlake.functions.text import fold_col, normal_spacing_col
from fitlake.plans import inputs
from fitlake.plans.alias_checks import interchangeable_part_groups_of
from fitlake.plans.layers import MEASURE_COLUMNS, PRODUCT_KEYS, GoldParts, silver_products

VEHICLE = ["marca", "modelo", "ano"]


def filled(column: str):
    """Neither NULL nor empty after removing edge white space."""
    return F.col(column).isNotNull() & (strip_edges(column) != "")


# -- products -------------------------------------------------------------------


def product_golden_records_of(products: DataFrame) -> DataFrame:
    """One record per catalogue code (trimmed and case-folded): in every
    column the value that most of its products have, ties to the smallest.

    All columns are counted in one pass as (code, column, value) rows, which
    are added up before they are compared, so a code with very many products
    is never gathered in one place."""
    columns = [c for c in products.columns if c not in ("codigo", "dt_insert")]
    codes = products.select("codigo").distinct().withColumn("forma", fold_col("codigo")).where("forma != ''")
    named = products.join(codes, "codigo")
    values = [
        F.struct(
            F.lit(c).alias("coluna"),
            (F.lit(None).cast("string") if c in MEASURE_COLUMNS else F.when(filled(c), F.col(c))).alias("texto"),
            (F.col(c) if c in MEASURE_COLUMNS else F.lit(None)).cast("float").alias("numero"),
        )
        for c in columns
    ]
    cells = named.select("forma", F.explode(F.array(*values)).alias("v")).select("forma", "v.*").where("texto is not null or numero is not null")
    counted = cells.groupBy("forma", "coluna", "texto", "numero").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("forma", "coluna").agg(F.min(F.struct(-F.col("n"), "texto", "numero")).alias("v"))
    wide = best.groupBy("forma").agg(*[
        F.max(F.when(F.col("coluna") == c, F.col("v.numero" if c in MEASURE_COLUMNS else "v.texto"))).alias(c) for c in columns
    ])
    sizes = named.groupBy("forma").agg(F.count(F.lit(1)).alias("produtos"))
    return sizes.join(wide, "forma", "left").select(F.col("forma").alias("codigo"), "produtos", *columns)


def product_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share a catalogue code merged into one complete record."""
    return product_golden_records_of(silver_products(inputs.catalog(spark, source_dir)))


# -- vehicles ----------------------------------------------------------------------


def interchange_fitment_gains_of(alias: DataFrame, feed: DataFrame) -> DataFrame:
    """Vehicles that another catalogue code of the same interchangeable group
    fits but the code itself does not, with the number of codes that do.

    Vehicles that every code of a group fits are left out before the group's
    codes are paired with the rest."""
    groups = interchangeable_part_groups_of(alias).where("tamanho > 1").select("alias", "grupo", "tamanho").checkpoint()
    lines = alias.where(filled("codigo_fabricante") & F.col("alias").isNotNull()).select("alias", "codigo_fabricante").distinct()
    vehicles = feed.where("complemento is not null and marca is not null").select("codigo_fabricante", *VEHICLE).distinct()
    fits = groups.join(lines, "alias").join(vehicles, "codigo_fabricante").select("alias", "grupo", "tamanho", *VEHICLE).distinct().checkpoint()
    some = fits.groupBy("grupo", "tamanho", *VEHICLE).agg(F.count(F.lit(1)).alias("itens")).where("itens < tamanho")
    pairs = some.drop("tamanho").join(groups.select("alias", "grupo"), "grupo")
    known = fits.select(*[F.col(c).alias(f"_{c}") for c in ("alias", *VEHICLE)])
    same = (F.col("alias") == F.col("_alias")) & (F.col("marca") == F.col("_marca"))
    same &= F.col("modelo").eqNullSafe(F.col("_modelo")) & F.col("ano").eqNullSafe(F.col("_ano"))
    return pairs.join(known, same, "left_anti").select("alias", *VEHICLE, "grupo", "itens")


def interchange_fitment_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles to add to catalogue codes so that interchangeable items offer
    the same ones."""
    return interchange_fitment_gains_of(inputs.aliases(spark, source_dir), inputs.feed(spark, source_dir))


def reached_codes(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """Distinct OEM codes on an alias line whose alias is a catalogue code."""
    codes = catalog.select(F.col("codigo").alias("alias")).where("alias is not null").distinct()
    return alias.join(codes, "alias", "left_semi").where("codigo_fabricante is not null").select("codigo_fabricante").distinct()


def vehicle_category_gaps_of(catalog: DataFrame, alias: DataFrame, feed: DataFrame) -> DataFrame:
    """For each vehicle the product categories that no catalogue part of gold
    covers, and how many of its OEM codes no product reaches."""
    full = [F.col(c).isNotNull() for c in VEHICLE]
    fitted = feed.where(F.col("complemento").isNotNull() & full[0] & full[1] & full[2]).select(*VEHICLE, "codigo_fabricante").distinct()
    covered = GoldParts(catalog, alias, feed).tuples(["produto_categoria"], [f"veiculo_{c}" for c in VEHICLE])
    covered = covered.where("produto_categoria is not null").select(*[F.col(f"veiculo_{c}").alias(c) for c in VEHICLE], "produto_categoria")
    have = covered.groupBy(*VEHICLE).agg(F.collect_set("produto_categoria").alias("tem"))
    reached = reached_codes(catalog, alias).withColumn("alcancado", F.lit(1))
    lost = fitted.join(reached, "codigo_fabricante", "left").groupBy(*VEHICLE).agg(
        F.count(F.when(F.col("alcancado").isNull(), F.col("codigo_fabricante"))).alias("codigos_sem_produto")
    )
    # The catalogue has a short list of categories.
    every = catalog.agg(F.collect_set("categoria")).scalar()
    missing = F.sort_array(F.array_except(every, F.coalesce("tem", F.array().cast("array<string>"))))
    return lost.join(have, VEHICLE, "left").select(*VEHICLE, missing.alias("categorias_faltando"), "codigos_sem_produto")


def vehicle_category_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories without a compatible part, per vehicle."""
    return vehicle_category_gaps_of(*_tables(spark, source_dir))


# -- aliases -----------------------------------------------------------------------


def makers_by_code(rows: DataFrame, code: str, out: str) -> DataFrame:
    """The normal forms of the manufacturer names seen with each code."""
    pairs = rows.where(F.col(code).isNotNull() & F.col("fabricante").isNotNull()).select(code, "fabricante").distinct()
    names = pairs.select("fabricante").distinct().withColumn("forma", normal_spacing_col("fabricante")).where("forma != ''")
    return pairs.join(names, "fabricante").groupBy(code).agg(F.array_sort(F.collect_set("forma")).alias(out))


def alias_maker_conflicts_of(catalog: DataFrame, alias: DataFrame, feed: DataFrame) -> DataFrame:
    """Alias lines whose catalogue code and OEM code have no manufacturer in
    common, with the vehicles that such a line attaches."""
    lines = alias.where("alias is not null and codigo_fabricante is not null").select("alias", "codigo_fabricante").distinct()
    ours = makers_by_code(catalog, "codigo", "fabricantes_catalogo").withColumnRenamed("codigo", "alias")
    theirs = makers_by_code(feed, "codigo_fabricante", "fabricantes_feed")
    wrong = lines.join(ours, "alias").join(theirs, "codigo_fabricante").where(~F.arrays_overlap("fabricantes_catalogo", "fabricantes_feed"))
    vehicles = feed.where("complemento is not null").groupBy("codigo_fabricante").agg(F.count_distinct("marca", "modelo").alias("veiculos"))
    return wrong.join(vehicles, "codigo_fabricante", "left").fillna(0, ["veiculos"]).select(
        "alias", "codigo_fabricante", "fabricantes_catalogo", "fabricantes_feed", "veiculos"
    )


def alias_maker_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias lines that lead to another manufacturer's part."""
    return alias_maker_conflicts_of(*_tables(spark, source_dir))


def alias_resolution_after_cleanup_of(catalog: DataFrame, alias: DataFrame) -> DataFrame:
    """How many products reach each OEM code, with codes compared exactly and
    after trimming and case folding.

    A product has one code, so products are counted per code first and the
    counts are added up over the alias lines."""
    products = catalog.select(*PRODUCT_KEYS).distinct().where("codigo is not null").groupBy("codigo").agg(F.count(F.lit(1)).alias("n"))
    lines = alias.where("alias is not null and codigo_fabricante is not null").select("alias", "codigo_fabricante").distinct()
    exact = lines.join(products, lines["alias"] == products["codigo"]).groupBy("codigo_fabricante").agg(F.sum("n").alias("produtos_exatos"))
    clean_products = products.withColumn("forma", fold_col("codigo")).groupBy("forma").agg(F.sum("n").alias("n"))
    clean_lines = lines.withColumn("forma", fold_col("alias")).select("forma", "codigo_fabricante").distinct()
    clean = clean_lines.join(clean_products, "forma").groupBy("codigo_fabricante").agg(F.sum("n").alias("produtos_limpos"))
    return clean.join(exact, "codigo_fabricante", "left").fillna(0, ["produtos_exatos"]).select(
        "codigo_fabricante", "produtos_exatos", "produtos_limpos", (F.col("produtos_exatos") == 0).alias("recuperado")
    )


def alias_resolution_after_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """OEM codes that gold would reach if codes were clean."""
    return alias_resolution_after_cleanup_of(inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir))


# -- losses ------------------------------------------------------------------------


def layer_loss_report_of(catalog: DataFrame, alias: DataFrame, feed: DataFrame) -> DataFrame:
    """Where the lines of each input get lost before a product meets a
    vehicle in gold.

    Lines are counted per code before any join, so repeated codes cost
    nothing more."""
    codes = catalog.select(F.col("codigo").alias("alias")).where("alias is not null").distinct()
    fitted = feed.where("complemento is not null and codigo_fabricante is not null").select("codigo_fabricante").distinct()
    fitted = fitted.withColumn("com_veiculo", F.lit(True))
    lines = alias.groupBy("alias", "codigo_fabricante").agg(F.count(F.lit(1)).alias("n")).join(fitted, "codigo_fabricante", "left")
    of_alias = lines.join(codes.withColumn("com_produto", F.lit(True)), "alias", "left").select(
        F.lit("code_aliases").alias("entrada"), "n",
        F.when(F.col("com_produto").isNull(), "sem_produto").when(F.col("com_veiculo").isNull(), "sem_veiculo").otherwise("completo").alias("destino"),
    )
    known = lines.where("alias is not null").groupBy("alias").agg(F.max(F.coalesce("com_veiculo", F.lit(False))).alias("com_veiculo"))
    per_code = catalog.groupBy(F.col("codigo").alias("alias")).agg(F.count(F.lit(1)).alias("n")).join(known, "alias", "left")
    of_catalog = per_code.select(
        F.lit("catalog_rows").alias("entrada"), "n",
        F.when(F.col("com_veiculo").isNull(), "sem_alias").when(~F.col("com_veiculo"), "sem_veiculo").otherwise("completo").alias("destino"),
    )
    sent = feed.groupBy("codigo_fabricante", F.col("complemento").isNull().alias("vazio")).agg(F.count(F.lit(1)).alias("n"))
    reached = reached_codes(catalog, alias).withColumn("alcancado", F.lit(True))
    of_feed = sent.join(reached, "codigo_fabricante", "left").select(
        F.lit("fitment_feed").alias("entrada"), "n",
        F.when(F.col("vazio"), "sem_complemento").when(F.col("alcancado").isNull(), "sem_produto").otherwise("completo").alias("destino"),
    )
    ends = {"catalog_rows": "sem_alias", "code_aliases": "sem_produto", "fitment_feed": "sem_complemento"}
    second = {"catalog_rows": "sem_veiculo", "code_aliases": "sem_veiculo", "fitment_feed": "sem_produto"}
    none = [(t, 0, d) for t in ends for d in (ends[t], second[t], "completo")]
    zero = catalog.sparkSession.createDataFrame(none, "entrada string, n bigint, destino string")
    every = of_catalog.unionByName(of_alias).unionByName(of_feed).unionByName(zero)
    return every.groupBy("entrada", "destino").agg(F.sum("n").alias("linhas"))


def layer_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of catalogue, alias list and feed by where they get lost."""
    return layer_loss_report_of(*_tables(spark, source_dir))


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.catalog(spark, source_dir), inputs.aliases(spark, source_dir), inputs.feed(spark, source_dir)
