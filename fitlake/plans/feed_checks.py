"""Health checks and history over the landed compatibility feed
(``fitment_feed``): duplicates, missing values, run summaries, late rows,
per-run diffs, record history and manufacturer spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitlake.functions.keys import plain_concatenation
from fitlake.functions.numbers import strip_edges
from fitlake.functions.text import normal_spacing_col
from fitlake.plans import inputs
from fitlake.plans.layers import VEHICLE_KEY, by_vehicle, exploded_feed, latest_feed_rows, vehicle_batch

FEED_COLUMNS = ["lote", "coletado_em", "ano", "codigo_fabricante", "complemento", "fabricante", "marca", "modelo"]
PROFILED = ["ano", "codigo_fabricante", "complemento", "fabricante", "marca", "modelo"]
RECORD = ["ano", "complemento", "codigo_fabricante", "marca", "modelo"]


def feed_exact_duplicates_of(feed: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per sync run.

    Equal rows are brought together before they are counted: few rows have
    copies, so counting where they are read would hold nearly all of them."""
    copies = by_vehicle(feed.select(*FEED_COLUMNS)).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_run = copies.groupBy("lote").agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("distintas"))
    return per_run.select("lote", "linhas", "distintas", (F.col("linhas") - F.col("distintas")).alias("copias_extras"))


def feed_null_profile_of(feed: DataFrame) -> DataFrame:
    """NULL and blank counts per (sync run, column), one pass over the feed.

    The per-column counts are computed as columns of one aggregate and
    then unpivoted, instead of one scan per column."""
    aggs = [F.count(F.lit(1)).alias("linhas")]
    for c in PROFILED:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
        if c == "ano":
            aggs.append(F.lit(0).cast("bigint").alias(f"v_{c}"))
        else:
            aggs.append(F.count(F.when(strip_edges(c) == "", 1)).alias(f"v_{c}"))
    wide = feed.groupBy("lote").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"n_{c}").alias("nulos"), F.col(f"v_{c}").alias("vazios")) for c in PROFILED])
    )
    return wide.select("lote", "linhas", stacked.alias("s")).select(
        "lote", "s.coluna", "linhas", F.col("s.nulos").cast("bigint").alias("nulos"), F.col("s.vazios").cast("bigint").alias("vazios")
    )


def feed_run_summary_of(feed: DataFrame) -> DataFrame:
    """Per sync run: rows, distinct OEM codes, distinct vehicle keys and
    the fetch window."""
    base = feed.groupBy("lote").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("codigo_fabricante").alias("codigos"),
        F.min("coletado_em").alias("inicio"),
        F.max("coletado_em").alias("fim"),
    )
    keys = (
        exploded_feed(by_vehicle(feed.select("lote", *VEHICLE_KEY)).distinct()).distinct()
        .groupBy("lote").agg(F.count(F.lit(1)).alias("chaves"))
    )
    joined = base.join(keys, "lote", "left")
    return joined.select(
        "lote", "linhas", "codigos", F.coalesce("chaves", F.lit(0)).cast("bigint").alias("chaves"), "inicio", "fim"
    )


def feed_record_history_of(feed: DataFrame) -> DataFrame:
    """First and last sync run carrying each unsplit record, distinct runs
    and rows."""
    return feed.groupBy(*RECORD).agg(
        F.min("lote").alias("primeiro_lote"),
        F.max("lote").alias("ultimo_lote"),
        F.count_distinct("lote").alias("lotes"),
        F.count(F.lit(1)).alias("linhas"),
    )


def late_feed_rows_of(feed: DataFrame) -> DataFrame:
    """Rows fetched before the latest fetch time of all earlier runs.

    The watermark of run k is the maximum fetch time over runs below k: a
    running maximum over the per-run maxima (one row per run, a small
    table), joined back to the rows by run."""
    per_run = feed.groupBy("lote").agg(F.max("coletado_em").alias("__fim"))
    earlier = Window.orderBy("lote").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select("lote", F.max("__fim").over(earlier).alias("marca_d_agua"))
    rows = feed.select("lote", "coletado_em").join(F.broadcast(marks), "lote")
    late = F.col("coletado_em") < F.col("marca_d_agua")
    delay_us = F.unix_micros("marca_d_agua") - F.unix_micros("coletado_em")
    return rows.groupBy("lote").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(late, 1)).alias("atrasadas"),
        F.max(F.when(late, delay_us)).alias("atraso_max_us"),
    )


def feed_lote_diff_of(feed: DataFrame) -> DataFrame:
    """Vehicle keys added, removed and changed between consecutive runs.

    Each run's keys are reduced to one value (manufacturer of the latest
    row).  All runs of a key lie in one task then, so its runs are compared
    with the ones before and after without another shuffle.  Keys compare
    NULL-safely on their own columns, so no per-row key hash is computed."""
    per_run = latest_feed_rows(feed, ["lote"]).select("lote", *VEHICLE_KEY, F.col("__best.fabricante").alias("fabricante"))
    runs_of_key = Window.partitionBy(*VEHICLE_KEY).orderBy("lote")
    seen = per_run.select(
        "lote", F.lag("lote").over(runs_of_key).eqNullSafe(F.col("lote") - 1).alias("__before"),
        F.lead("lote").over(runs_of_key).eqNullSafe(F.col("lote") + 1).alias("__after"),
        F.lag("fabricante").over(runs_of_key).eqNullSafe(F.col("fabricante")).alias("__same"),
    )
    lotes = feed.select("lote").distinct()
    bounds = lotes.agg(F.min("lote").alias("lo"), F.max("lote").alias("hi"))
    per_lote = seen.where(F.col("lote").isNotNull()).groupBy("lote").agg(
        F.count(F.when(~F.col("__before"), 1)).alias("adicionadas"),
        F.count(F.when(~F.col("__after"), 1)).alias("__last"),
        F.count(F.when(F.col("__before") & ~F.col("__same"), 1)).alias("alteradas"),
    )
    # Keys that do not go on after a run are missing from the next one.
    nothing = F.lit(0).cast("bigint")
    here = F.struct("lote", "adicionadas", nothing.alias("removidas"), "alteradas")
    following = F.struct((F.col("lote") + 1).alias("lote"), nothing.alias("adicionadas"), F.col("__last").alias("removidas"), nothing.alias("alteradas"))
    counted = per_lote.select(F.inline(F.array(here, following))).groupBy("lote").agg(
        *[F.sum(c).alias(c) for c in ("adicionadas", "removidas", "alteradas")]
    )
    window = F.sequence(F.col("lo") + 1, F.col("hi"))
    runs = bounds.where(F.col("hi") > F.col("lo")).select(F.explode(window).alias("lote"))
    full = runs.join(counted, "lote", "left")
    stacked = F.explode(
        F.array(
            F.struct(F.lit("added").alias("mudanca"), F.col("adicionadas").alias("chaves")),
            F.struct(F.lit("removed").alias("mudanca"), F.col("removidas").alias("chaves")),
            F.struct(F.lit("changed").alias("mudanca"), F.col("alteradas").alias("chaves")),
        )
    )
    return full.select("lote", stacked.alias("s")).select(
        F.col("lote").cast("bigint").alias("lote"), "s.mudanca", F.coalesce("s.chaves", F.lit(0)).cast("bigint").alias("chaves")
    )


def maker_name_variants_of(feed: DataFrame) -> DataFrame:
    """Manufacturer spellings that differ only in case or spacing.

    Rows are first counted per raw spelling (a small table), the normal
    form is computed once per spelling, and the most common spelling per
    form is picked from that small table."""
    spellings = feed.where(F.col("fabricante").isNotNull()).groupBy("fabricante").agg(F.count(F.lit(1)).alias("__n"))
    normal = spellings.withColumn("forma_normal", normal_spacing_col("fabricante"))
    # Most rows first, then the smallest spelling in code-point order.
    most_common = F.min_by("fabricante", F.struct(-F.col("__n"), F.col("fabricante")))
    grouped = normal.groupBy("forma_normal").agg(
        F.count(F.lit(1)).alias("grafias"),
        F.sum("__n").cast("bigint").alias("linhas"),
        most_common.alias("mais_comum"),
    )
    return grouped.where(F.col("grafias") >= 2)


def batch_duplicate_keys_of(feed: DataFrame) -> DataFrame:
    """Vehicle keys on two or more rows of one sync run (each repeated
    token counts), with the distinct manufacturers among them.

    Rows are first counted per (run, unsplit record, manufacturer), so the
    explode multiplies the reduced rows, not every repeated row.  The feed is
    shuffled once, by vehicle, for all groupings."""
    per_record = (
        by_vehicle(feed.where(F.col("complemento").isNotNull()))
        .groupBy("lote", *VEHICLE_KEY, "fabricante")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    tokens = exploded_feed(per_record)
    return (
        tokens.groupBy("lote", *VEHICLE_KEY)
        .agg(F.sum("__n").alias("linhas"), F.count_distinct("fabricante").alias("fabricantes"))
        .where(F.col("linhas") >= 2)
    )


def fitment_id_collisions_of(feed: DataFrame) -> DataFrame:
    """Concatenated key texts that two or more distinct keys share."""
    keys = exploded_feed(feed).select(*VEHICLE_KEY).distinct()
    complete = keys.dropna(subset=VEHICLE_KEY)
    texts = complete.select(plain_concatenation(VEHICLE_KEY).alias("texto"))
    return texts.groupBy("texto").agg(F.count(F.lit(1)).alias("chaves")).where(F.col("chaves") >= 2)


def variant_token_counts_of(feed: DataFrame) -> DataFrame:
    """Occurrences of each variant token and the distinct records carrying it."""
    rows = exploded_feed(feed).withColumnRenamed("complemento", "token")
    record = F.struct("ano", "codigo_fabricante", "marca", "modelo")
    return rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(record).alias("registros"),
    )


def vehicle_dimension_of(feed: DataFrame) -> DataFrame:
    """Per (make, model) of silver vehicles: year range, distinct variant
    tokens, distinct OEM codes and silver rows."""
    silver = vehicle_batch(feed, None)
    return silver.groupBy("marca", "modelo").agg(
        F.min("ano").alias("ano_min"),
        F.max("ano").alias("ano_max"),
        F.count_distinct("complemento").alias("variantes"),
        F.count_distinct("codigo_fabricante").alias("codigos_oem"),
        F.count(F.lit(1)).alias("chaves"),
    )


# -- jobs --------------------------------------------------------------------


def feed_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate rows per sync run."""
    return feed_exact_duplicates_of(inputs.feed(spark, source_dir))


def feed_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and blank values per column and sync run."""
    return feed_null_profile_of(inputs.feed(spark, source_dir))


def feed_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, codes, keys and fetch window per sync run."""
    return feed_run_summary_of(inputs.feed(spark, source_dir))


def feed_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sync run of every feed record."""
    return feed_record_history_of(inputs.feed(spark, source_dir))


def late_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows fetched before what an earlier sync run had already fetched."""
    return late_feed_rows_of(inputs.feed(spark, source_dir))


def feed_lote_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys added, removed and changed between consecutive sync runs."""
    return feed_lote_diff_of(inputs.feed(spark, source_dir))


def maker_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer spellings that differ only in case or spacing."""
    return maker_name_variants_of(inputs.feed(spark, source_dir))


def batch_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle keys repeated within a sync run."""
    return batch_duplicate_keys_of(inputs.feed(spark, source_dir))


def fitment_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys a plain-concatenation hash would merge."""
    return fitment_id_collisions_of(inputs.feed(spark, source_dir))


def variant_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each variant token occurs in the feed."""
    return variant_token_counts_of(inputs.feed(spark, source_dir))


def vehicle_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicle dimension built from silver vehicles."""
    return vehicle_dimension_of(inputs.feed(spark, source_dir))


def oem_codes_without_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed OEM codes no catalogue product reaches, with rows and last run."""
    feed = inputs.feed(spark, source_dir)
    catalog = inputs.catalog(spark, source_dir)
    alias = inputs.aliases(spark, source_dir)
    codes = catalog.where(F.col("codigo").isNotNull()).select(F.col("codigo").alias("__c")).distinct()
    reached = alias.join(codes, alias["alias"] == codes["__c"], "left_semi").select(
        F.col("codigo_fabricante").alias("__oem")
    ).where(F.col("__oem").isNotNull()).distinct()
    per_code = feed.where(F.col("codigo_fabricante").isNotNull()).groupBy("codigo_fabricante").agg(
        F.count(F.lit(1)).alias("linhas"), F.max("lote").alias("ultimo_lote")
    )
    return per_code.join(reached, per_code["codigo_fabricante"] == reached["__oem"], "left_anti")


def vehicle_key_history_of(feed: DataFrame) -> DataFrame:
    """Type-2 history of silver vehicles: per vehicle key, one row per
    stretch of sync runs over which the merged part manufacturer stayed
    the same.

    Each run's value for a key is its latest row in that run.  A run that
    does not carry the key leaves silver unchanged, so only a different
    manufacturer (NULL-safe) opens a new version.  ``desde_lote`` is the
    run that set the value, ``ate_lote`` the last run before the next
    version (NULL while current).  Windows are partitioned by key, and a
    key has at most one row per run."""
    per_run = latest_feed_rows(feed, ["lote"]).select(
        "lote", *VEHICLE_KEY, F.col("__best.fabricante").alias("fabricante")
    )
    by_key = Window.partitionBy(*VEHICLE_KEY).orderBy("lote")
    opened = ~F.col("fabricante").eqNullSafe(F.lag("fabricante").over(by_key)) | F.lag("lote").over(by_key).isNull()
    versions = per_run.withColumn("__v", F.sum(opened.cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = versions.groupBy(*VEHICLE_KEY, "__v").agg(
        F.min("lote").alias("desde_lote"), F.first("fabricante").alias("fabricante")
    )
    following = F.lead("desde_lote").over(Window.partitionBy(*VEHICLE_KEY).orderBy("desde_lote"))
    return stretches.select(
        *VEHICLE_KEY,
        "fabricante",
        "desde_lote",
        (following - 1).alias("ate_lote"),
        following.isNull().alias("vigente"),
    )


def vehicle_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer history of every vehicle key across sync runs."""
    return vehicle_key_history_of(inputs.feed(spark, source_dir))
