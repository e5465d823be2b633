"""Layer jobs: land, refine, join and publish, writing real tables.

Each job takes ``(spark, source_dir)`` and reads the raw tables there.
Tables are written under a lake folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``), one lake per source folder,
and registered in the session catalog under their layer names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fitlake.functions.keys import surrogate_key
from fitlake.operators.columns import stamp
from fitlake.plans import inputs
from fitlake.plans.layers import (
    DEFAULT_CANDIDATE,
    DEFAULT_LOAD_TIME,
    SHARED_KEY,
    SILVER_VEHICLE_COLUMNS,
    VEHICLE_KEY,
    gold,
    gold_from_codes,
    latest_feed_rows,
    products_with_codes,
    merge_vehicles,
    silver_alias,
    silver_products,
    vehicle_batch,
)
from fitlake.session import checkpoint_root
from fitlake.sources.payloads import decode_records, quarantine
from fitlake.sources.snapshots import SnapshotTable
from fitlake.sources.tables import CURRENT, export_files, overwrite_table, packed, path_exists, read_marker, read_table, root_for_inputs, write_marker

GOLD_EXPORT_COLUMNS = [
    "produto_codigo_alias",
    "produto_codigo_original_fabricante",
    "produto_categoria",
    "veiculo_ano",
    "veiculo_complemento",
    "veiculo_marca",
    "veiculo_modelo",
]


# Version of the folder layout under the lake root; a layout change gets a
# fresh folder instead of reading markers written in an older layout.
LAKE_LAYOUT = 8


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """The lake folder for the inputs in ``source_dir`` (stable, so a
    restarted job finds its own earlier progress)."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fitlake-lake-v{LAKE_LAYOUT}-{tag}"


# -- bronze -----------------------------------------------------------------------


def bronze_vehicles_of(payloads: DataFrame, at: datetime | None = DEFAULT_LOAD_TIME, keep: list[str] | None = None) -> DataFrame:
    """Feed records decoded from the responses, with the load time."""
    return stamp(decode_records(payloads, keep=keep), at=at)


def bronze_vehicles_load(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Decode feed responses into bronze records; failed responses go to
    a quarantine table with their reason."""
    lake = lake or lake_root(spark, source_dir)
    payloads = inputs.payloads(spark, source_dir)
    failed = quarantine(payloads).select("payload_id", "lote", "url", "status_http", "motivo")
    overwrite_table(failed, "bronze_vehicles_quarantine", f"{lake}/bronze/vehicles_quarantine")
    return overwrite_table(bronze_vehicles_of(payloads, at), "bronze_vehicles", f"{lake}/bronze/vehicles")


# -- silver -----------------------------------------------------------------------


def silver_alias_refresh(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Copy bronze alias rows to silver unchanged, names slugged again."""
    lake = lake or lake_root(spark, source_dir)
    bronze = stamp(inputs.aliases(spark, source_dir), at=at)
    return overwrite_table(silver_alias(bronze), "silver_alias", f"{lake}/silver/alias")


def silver_products_build(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Widen catalogue lines into the silver products table."""
    lake = lake or lake_root(spark, source_dir)
    wide = silver_products(inputs.catalog(spark, source_dir), at=at)
    return overwrite_table(wide, "silver_products", f"{lake}/silver/products")


def vehicles_table(spark: SparkSession, lake: str, name: str = "silver_vehicles", keys: Sequence[str] = ("id",)) -> SnapshotTable:
    return SnapshotTable(spark, name, f"{lake}/silver/vehicles", keys=keys)


def merge_into_vehicles(table: SnapshotTable, batch: DataFrame, delete_missing: bool = False) -> DataFrame:
    """Merge a keyed batch (one row per ``id``) into the silver vehicles
    table, created when missing.  Only buckets that the batch has rows in are
    written; with ``delete_missing`` the batch replaces the table."""
    return table.commit(batch, dealt_by=SHARED_KEY) if delete_missing else table.merge(batch)


def input_paths(source_dir: str, *names: str) -> list[str]:
    return [f"{source_dir.rstrip('/')}/{name}.parquet" for name in names]


def silver_vehicles_upsert(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Split and key the whole landed feed and merge it into an empty silver
    vehicles table, whatever an earlier run left there.  To add a batch to
    the existing table, use ``merge_into_vehicles``."""
    lake = lake or lake_root(spark, source_dir)
    merged = merge_vehicles(None, vehicle_batch(inputs.feed(spark, source_dir), at))
    return vehicles_table(spark, lake).commit(merged, dealt_by=SHARED_KEY)


def latest_lote(feed: DataFrame):
    """The newest sync run, as a scalar subquery column."""
    return feed.agg(F.max("lote")).scalar()


def keyed_upsert_mirror(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Merge a full resend (the newest sync run) into silver vehicles built
    from the earlier runs so that silver mirrors the resend: keys it no
    longer carries are deleted."""
    lake = lake or lake_root(spark, source_dir)
    feed = inputs.feed(spark, source_dir)
    newest = latest_lote(feed)
    table = vehicles_table(spark, f"{lake}/mirror", "silver_vehicles_mirror")
    table.commit(vehicle_batch(feed.where(F.col("lote") < newest), at), dealt_by=SHARED_KEY)
    return merge_into_vehicles(table, vehicle_batch(feed.where(F.col("lote") == newest), at), delete_missing=True)


def feed_state_as_of_lote(spark: SparkSession, source_dir: str, lote_max: int = 12) -> DataFrame:
    """Silver vehicles as they stood after sync run ``lote_max``."""
    feed = inputs.feed(spark, source_dir).where(F.col("lote") <= lote_max)
    return vehicle_batch(feed, None).select(*[c for c in SILVER_VEHICLE_COLUMNS if c != "dt_insert"])


def vehicles_lote_replay(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Merge every sync run into silver vehicles one at a time, in order.

    The feed is reduced once to the latest row per (run, vehicle key) and
    staged partitioned by run, so each merge reads only its own run's
    partition instead of re-scanning and re-exploding the whole feed.  A
    progress record names the last merged run and is advanced only after
    that run's snapshot is committed, so a stop at any point followed by a
    rerun merges each run exactly once and ends in the same table.  A run
    number with no rows still advances the progress.  When a file of the feed
    was replaced, the replay starts anew.
    """
    lake = lake or lake_root(spark, source_dir)
    root = root_for_inputs(spark, f"{lake}/replay", input_paths(source_dir, "fitment_feed"), may_grow=True)
    feed = inputs.feed(spark, source_dir)
    table = SnapshotTable(spark, "silver_vehicles_replay", f"{root}/vehicles", keep=2)
    merge_runs(feed, table, root, at)
    current = table.current()
    return vehicle_batch(feed.limit(0), at) if current is None else current


def merge_runs(feed: DataFrame, table: SnapshotTable, root: str, at: datetime | None) -> None:
    """Merge the sync runs of ``feed`` that the progress record below ``root``
    does not have yet, one after another; each version is labelled with its
    run."""
    spark, progress, staged_path = feed.sparkSession, f"{root}/_progress", f"{root}/staged"
    # Sync-run numbers are a short list (one per run), safe to collect.
    present = sorted(r[0] for r in feed.select("lote").distinct().collect() if r[0] is not None)
    done = read_marker(spark, progress)
    if not present or (done is not None and int(done) >= present[-1]):
        return
    start = int(done) + 1 if done else present[0]
    per_run = latest_feed_rows(feed.where(F.col("lote") >= start), ["lote"]).select(
        "lote", *VEHICLE_KEY, F.col("__best.fabricante").alias("fabricante")
    )
    if at is not None:
        per_run = without_repeats(per_run)
    per_run.write.mode("overwrite").partitionBy("lote").parquet(staged_path)
    staged = spark.read.schema(per_run.schema).parquet(staged_path)
    for lote in range(start, present[-1] + 1):
        if lote in present:
            rows = staged.where(F.col("lote") == lote).drop("lote")
            batch = stamp(rows, at=at).withColumn("id", surrogate_key(VEHICLE_KEY)).select(*SILVER_VEHICLE_COLUMNS)
            table.merge(batch, label=str(lote))
        write_marker(spark, progress, str(lote))


def without_repeats(per_run: DataFrame) -> DataFrame:
    """The rows (one per run and vehicle key) that differ from what the key's
    run before said.  With one load time for all runs, merging the others
    would write rows that the table has."""
    before = Window.partitionBy(*VEHICLE_KEY).orderBy("lote")
    said = F.lag(F.struct("fabricante")).over(before)
    marked = per_run.withColumn("__said", said)
    return marked.where(F.col("__said").isNull() | ~F.col("__said.fabricante").eqNullSafe(F.col("fabricante"))).drop("__said")


# -- gold -------------------------------------------------------------------------


def gold_from_sources(
    spark: SparkSession,
    source_dir: str,
    at: datetime | None = DEFAULT_LOAD_TIME,
    candidate_name: str = DEFAULT_CANDIDATE,
    feed: DataFrame | None = None,
) -> DataFrame:
    """The gold table computed from the raw inputs in one lazy plan (for
    small inputs and tests; jobs persist silver first, see
    ``stored_silver``)."""
    products = silver_products(inputs.catalog(spark, source_dir), at=at)
    alias = silver_alias(stamp(inputs.aliases(spark, source_dir), at=at))
    vehicles = vehicle_batch(feed if feed is not None else inputs.feed(spark, source_dir), at)
    return gold(products, alias, vehicles, candidate_name, at)


def stored_silver(
    spark: SparkSession, source_dir: str, lake: str, at: datetime | None = DEFAULT_LOAD_TIME
) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """The stored silver products, alias and vehicles (all sync runs) of the
    inputs as they are now, and the folder that holds them.

    Tables that an earlier job stored for the same input files are read;
    only missing ones are built.  A changed input gives a new folder."""
    root = root_for_inputs(spark, f"{lake}/stored", input_paths(source_dir, "catalog_rows", "code_aliases", "fitment_feed"))
    products = stored_or_built(spark, f"{root}/products", lambda: silver_products(inputs.catalog(spark, source_dir), at=at))
    alias = stored_or_built(spark, f"{root}/alias", lambda: silver_alias(stamp(inputs.aliases(spark, source_dir), at=at)))
    vehicles = stored_vehicles(spark, root)
    rows = vehicles.current()
    if rows is None:
        rows = vehicles.commit(vehicle_batch(inputs.feed(spark, source_dir), at).drop("id"), dealt_by=SHARED_KEY)
    return products, alias, with_ids(rows, "silver_vehicles_stored"), root


def stored_vehicles(spark: SparkSession, root: str) -> SnapshotTable:
    """Silver vehicles below a folder of ``stored_silver``, without ``id``.

    Hashes hardly shrink when compressed and would be most of the table, so
    ``with_ids`` works them out when it is read."""
    return SnapshotTable(spark, None, f"{root}/vehicles", keys=VEHICLE_KEY)


def with_ids(vehicles: DataFrame, name: str) -> DataFrame:
    """Stored vehicles with their ``id``, also under ``name`` in SQL."""
    rows = vehicles.withColumn("id", surrogate_key(VEHICLE_KEY))
    rows.createOrReplaceTempView(name)
    return rows


def stored_or_built(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``, written first if there is none."""
    if path_exists(spark, f"{path}/{CURRENT}"):
        return read_table(spark, path)
    return overwrite_table(build(), None, path)


def gold_of_stored(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    at: datetime | None = DEFAULT_LOAD_TIME,
    candidate_name: str = DEFAULT_CANDIDATE,
) -> DataFrame:
    """Gold over the stored silver tables (lazy).

    The products paired with their OEM codes are stored too: the vehicle
    join reads that side once per branch (matched, no code, no vehicle),
    and a stored table keeps the alias join from running three times."""
    products, alias, vehicles, root = stored_silver(spark, source_dir, lake, at)
    with_codes = stored_or_built(spark, f"{root}/products_with_codes", lambda: products_with_codes(products, alias))
    return gold_from_codes(with_codes, vehicles, candidate_name, at)


def gold_compatibility_build(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None,
    candidate_name: str = DEFAULT_CANDIDATE,
) -> DataFrame:
    """Build gold from the stored silver tables and write it in parallel,
    replacing rows and schema."""
    lake = lake or lake_root(spark, source_dir)
    table = gold_of_stored(spark, source_dir, lake, at, candidate_name)
    return overwrite_table(table, "gold_compatibility", f"{lake}/gold/compatibility")


def gold_single_file_export(
    spark: SparkSession, source_dir: str, num_files: int = 1, lake: str | None = None
) -> DataFrame:
    """Export gold as a plain Parquet folder of ``num_files`` files."""
    lake = lake or lake_root(spark, source_dir)
    exported = export_files(gold_of_stored(spark, source_dir, lake), f"{lake}/export/gold", num_files)
    return exported.select(*GOLD_EXPORT_COLUMNS)


# The hint keeps products in memory and lets vehicles stream past them; a merge
# join would sort all vehicles and hold those of a universal code on disk.
GOLD_SQL = """
SELECT /*+ SHUFFLE_HASH(c) */ c.*, v.*
FROM (
    SELECT p.*, a.codigo_fabricante AS produto_codigo_original_fabricante
    FROM silver_products_view AS p
    LEFT JOIN silver_alias_view AS a ON p.codigo = a.alias
) AS c
LEFT JOIN silver_vehicles_view AS v ON c.produto_codigo_original_fabricante = v.codigo_fabricante
"""


def gold_sql_view(
    spark: SparkSession, source_dir: str, at: datetime | None = DEFAULT_LOAD_TIME, lake: str | None = None
) -> DataFrame:
    """Gold as one SQL statement over the registered silver tables."""
    lake = lake or lake_root(spark, source_dir)
    products, alias, vehicles, _ = stored_silver(spark, source_dir, lake, at)
    products.createOrReplaceTempView("silver_products_view")
    alias.createOrReplaceTempView("silver_alias_view")
    vehicles.createOrReplaceTempView("silver_vehicles_view")
    joined = spark.sql(GOLD_SQL)
    return joined.select(
        joined["codigo"].alias("produto_codigo_alias"),
        joined["categoria"].alias("produto_categoria"),
        "produto_codigo_original_fabricante",
        joined["ano"].alias("veiculo_ano"),
        joined["complemento"].alias("veiculo_complemento"),
        joined["marca"].alias("veiculo_marca"),
        joined["modelo"].alias("veiculo_modelo"),
    )


# -- warehouse ------------------------------------------------------------------


def publish(df: DataFrame, format: str, options: dict[str, str], mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to a warehouse table through any Spark data source
    (``jdbc``, a connector, or a file format), then read it back and check the
    row count.  The rows are counted while they are written, so ``df`` is
    computed once.  ``mode`` overwrite replaces the table's content, append
    adds to it."""
    spark = df.sparkSession
    before = read_warehouse(spark, format, options).count() if mode == "append" else 0
    written = Observation()
    out = df.toDF(*[c.replace("-", "_") for c in df.columns]).observe(written, F.count(F.lit(1)).alias("rows"))
    packed(out.write, format).options(**options).mode(mode).save()
    back = read_warehouse(spark, format, options)
    expected, read = before + written.get["rows"], back.count()
    if expected != read:
        raise RuntimeError(f"warehouse holds {read} rows instead of {expected}")
    return back


def read_warehouse(spark: SparkSession, format: str, options: dict[str, str]) -> DataFrame:
    """Read a warehouse table through a Spark data source."""
    return spark.read.format(format).options(**options).load()


def warehouse_options(
    lake: str, table: str = "gold_compatibility", format: str | None = None, options: dict[str, str] | None = None
) -> tuple[str, dict[str, str]]:
    """The data source and options of a warehouse table.  Without a format it
    is a Parquet table store inside the lake."""
    if format is None:
        return "parquet", {"path": f"{lake}/warehouse/{table}"}
    return format, dict(options or {})


def warehouse_gold_publish(
    spark: SparkSession, source_dir: str, lake: str | None = None, format: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Publish gold to the warehouse table, replacing its content."""
    lake = lake or lake_root(spark, source_dir)
    fmt, chosen = warehouse_options(lake, format=format, options=options)
    back = publish(gold_of_stored(spark, source_dir, lake), fmt, chosen)
    return back.select(
        "produto_codigo_alias", "produto_codigo_original_fabricante", "produto_categoria",
        "veiculo_ano", "veiculo_marca", "veiculo_modelo",
    )


def five_reports(gold_df: DataFrame) -> DataFrame:
    """The five report answers as (report, value) rows.

    All reports count distinct values, so gold is first reduced to the
    distinct tuples of the columns they need; each report then reads that
    much smaller stored table."""
    from fitlake.plans import reports

    needed = gold_df.select(
        "produto_categoria", "produto_codigo_original_fabricante", "veiculo_marca", "veiculo_modelo", "veiculo_ano"
    ).distinct().checkpoint()
    unique = reports.count_unique_products(needed).select(F.lit("unique_products").alias("report"), F.col("qtd_produtos").alias("value"))
    per_product = reports.count_vehicles_per_product(needed).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("vehicles_per_product").alias("report"), "value"
    )
    # Each top report has at most one row; an aggregate over it yields one
    # row either way, NULL when there is no qualifying group.
    first_vehicle = reports.top_vehicle_of(needed).agg(F.max("qtd_produtos").alias("value")).select(
        F.lit("top_vehicle").alias("report"), "value"
    )
    year_row = reports.top_year_of(needed).agg(
        F.max("qtd_produtos").alias("qtd"), F.max("veiculo_ano").alias("ano")
    )
    first_year = year_row.select(F.lit("top_year").alias("report"), F.col("qtd").alias("value"))
    year_value = year_row.select(F.lit("top_year_year").alias("report"), F.col("ano").alias("value"))
    return unique.unionByName(per_product).unionByName(first_vehicle).unionByName(first_year).unionByName(year_value).select(
        "report", F.col("value").cast("bigint")
    )


def warehouse_reports(
    spark: SparkSession, source_dir: str, lake: str | None = None, format: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Publish gold, read it back from the warehouse and answer the five
    report questions."""
    lake = lake or lake_root(spark, source_dir)
    fmt, chosen = warehouse_options(lake, format=format, options=options)
    return five_reports(publish(gold_of_stored(spark, source_dir, lake), fmt, chosen))
