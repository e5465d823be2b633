"""The bronze, silver and gold layers of the compatibility lake.

* bronze -- inputs as received, slugged column names and a load time.
* silver products -- one row per product (five descriptive keys), one
  column per attribute, measurements parsed as 32-bit floats.
* silver alias -- the alias list as received.
* silver vehicles -- one row per vehicle fitment key (year, variant token,
  OEM code, make, model), keyed by a collision-free SHA-256 ``id``, with the
  part manufacturer of the latest feed row for that key.
* gold -- products joined to their OEM codes through the alias list and
  then to every compatible vehicle.

Each builder is a pure ``DataFrame -> DataFrame`` function; the jobs in
``fitlake.plans.pipeline`` add reading and writing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.functions.keys import surrogate_key
from fitlake.functions.numbers import parse_decimal
from fitlake.operators.columns import prefix_columns, slug_columns, slug_names, stamp, tag
from fitlake.operators.joins import attach_matches, resolve_alias
from fitlake.operators.merge import upsert
from fitlake.operators.reshape import attribute_names, explode_delimited, pivot_attributes
from fitlake.sources.tables import tasks_for

# Load time used when a job is given none, so that a rerun over the same
# inputs writes identical tables.
DEFAULT_LOAD_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Label written to gold's candidate_name column when none is given.
DEFAULT_CANDIDATE = "fitlake"

# The five columns that identify a catalogue product.
PRODUCT_KEYS = ["nome_sku", "fabricante", "codigo", "composicao", "categoria"]

# Slugs of the six measurement attributes, parsed as 32-bit floats in silver.
MEASURE_COLUMNS = [
    "altura_cm",
    "comprimento_cm",
    "largura_cm",
    "numero_de_espirais",
    "peso_bruto_kg",
    "peso_liquido_kg",
]

# Slugs of the text attributes every silver products table has.
TEXT_COLUMNS = [
    "posicao", "material", "lado", "garantia_meses", "diametro_mm",
    "observacao", "cor", "voltagem", "codigo_de_barras", "aplicacao",
]

# The vehicle fitment key, in hashing order.
VEHICLE_KEY = ["ano", "complemento", "codigo_fabricante", "marca", "modelo"]

# What all variants of one vehicle have in common.
SHARED_KEY = ["ano", "codigo_fabricante", "marca", "modelo"]

# Feed ordering deciding which row of a key is the latest.
FEED_ORDER = ["lote", "coletado_em", "fabricante"]

SILVER_VEHICLE_COLUMNS = [
    "ano", "complemento", "codigo_fabricante", "fabricante", "marca", "modelo", "dt_insert", "id",
]

GOLD_CODE = "produto_codigo_original_fabricante"
GOLD_ALIAS = "produto_codigo_alias"


# -- silver products -----------------------------------------------------------


def attribute_columns(names: Sequence[str]) -> dict[str, str]:
    """Map attribute names to output column names: measurements and the
    usual text attributes first in their fixed order, then the other slugs
    in code-point order.  Raises on two names with one slug, or an empty
    slug."""
    slugs = slug_names(list(names))
    by_slug = dict(zip(slugs, names))
    usual = MEASURE_COLUMNS + TEXT_COLUMNS
    order = [s for s in usual if s in by_slug]
    order += sorted(s for s in by_slug if s not in usual)
    return {by_slug[s]: s for s in order}


def silver_products(
    bronze: DataFrame,
    at: datetime | None = DEFAULT_LOAD_TIME,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Widen bronze catalogue lines to one row per product.

    ``names`` fixes the attribute names (and skips the discovery job);
    by default every distinct non-NULL ``nome_atributo`` becomes a column.
    The measurements and usual text attributes are always columns, NULL
    when no line names them, so that later jobs can rely on them.
    A cell holds the smallest non-NULL value in code-point order; the six
    measurements are parsed with the decimal-comma rule.
    """
    columns = attribute_columns(names if names is not None else attribute_names(bronze, "nome_atributo"))
    wide = pivot_attributes(bronze, PRODUCT_KEYS, "nome_atributo", "valor_atributo", columns)
    usual = MEASURE_COLUMNS + TEXT_COLUMNS
    wide = wide.withColumns({c: F.lit(None).cast("string") for c in usual if c not in wide.columns})
    others = [c for c in wide.columns if c not in (*PRODUCT_KEYS, *usual)]
    typed = wide.select(*PRODUCT_KEYS, *usual, *others).withColumns({c: parse_decimal(c) for c in MEASURE_COLUMNS})
    return stamp(typed, at=at)


# -- silver vehicles -----------------------------------------------------------


def exploded_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with one row per variant token (``complemento`` holds the
    token); rows with a NULL variant list give none."""
    return explode_delimited(feed, "complemento", "|")


def by_vehicle(feed: DataFrame) -> DataFrame:
    """The feed with all rows of a vehicle (``SHARED_KEY``) in one task.

    The number of tasks is given, as adaptive execution would merge them by
    their size before variants are split, which multiplies the rows.  It grows
    with the feed, so that tasks sort and group in memory at any size."""
    return feed.repartition(tasks_for(feed), *SHARED_KEY)


def latest_feed_rows(feed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Latest (lote, coletado_em, fabricante) per vehicle key (and extra
    ``keys``), as struct column ``__best``.

    The feed repeats each record in many sync runs, so the maximum is
    taken first per unsplit record (before the explode multiplies rows),
    then per variant token; the maximum is associative, so the result is
    the same as reducing the exploded rows directly, with far fewer rows
    sorted.  The feed is shuffled once, by ``SHARED_KEY``: both groupings, and
    later ones whose keys include it, find their rows together.  A 64-bit
    hash of the grouping columns leads the grouping keys so the aggregation
    sort compares mostly fixed-width prefixes instead of strings."""
    record = [*keys, *VEHICLE_KEY]
    order = F.struct(*[F.col(c) for c in FEED_ORDER])
    per_record = (
        by_vehicle(feed.where(F.col("complemento").isNotNull()))
        .withColumn("__h", F.xxhash64(*record))
        .groupBy("__h", *record)
        .agg(F.max(order).alias("__best"))
        .drop("__h")
    )
    tokens = explode_delimited(per_record, "complemento", "|")
    return (
        tokens.withColumn("__h", F.xxhash64(*record))
        .groupBy("__h", *record)
        .agg(F.max("__best").alias("__best"))
        .drop("__h")
    )


def vehicle_batch(feed: DataFrame, at: datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """The feed rows reduced to one silver row per vehicle key: part
    manufacturer from the latest row by (lote, coletado_em), remaining ties
    to the greatest manufacturer."""
    latest = latest_feed_rows(feed).withColumn("fabricante", F.col("__best.fabricante"))
    keyed = stamp(latest, at=at).withColumn("id", surrogate_key(VEHICLE_KEY))
    return keyed.select(*SILVER_VEHICLE_COLUMNS)


def merge_vehicles(
    target: DataFrame | None, batch: DataFrame, delete_missing: bool = False
) -> DataFrame:
    """Merge a keyed batch (one row per ``id``) into silver vehicles: matched keys are
    updated, new keys inserted and, unless ``delete_missing``, keys absent
    from the batch kept."""
    return upsert(target, batch, ["id"], on_duplicate="absent", delete_missing=delete_missing)


def silver_vehicles(
    feed: DataFrame,
    target: DataFrame | None = None,
    at: datetime | None = DEFAULT_LOAD_TIME,
    delete_missing: bool = False,
) -> DataFrame:
    """Split, key and merge a feed batch into ``target`` (None: empty)."""
    return merge_vehicles(target, vehicle_batch(feed, at), delete_missing)


# -- gold ------------------------------------------------------------------------


def products_with_codes(products: DataFrame, alias: DataFrame) -> DataFrame:
    """Silver products, prefixed ``produto_``, each paired with every alias
    line whose alias equals its code (``produto_codigo_alias``); no alias
    gives one row with a NULL OEM code."""
    prefixed = prefix_columns(products, "produto").withColumnRenamed("produto_codigo", GOLD_ALIAS)
    return resolve_alias(prefixed, alias, GOLD_ALIAS, "alias", "codigo_fabricante", GOLD_CODE)


def gold(
    products: DataFrame,
    alias: DataFrame,
    vehicles: DataFrame,
    candidate_name: str = DEFAULT_CANDIDATE,
    at: datetime | None = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """The denormalised product-by-vehicle table.

    Rows per product = sum over its alias lines of max(1, matching
    vehicles), or 1 without an alias.  Both joins are skew-safe (see
    ``attach_matches``)."""
    return gold_from_codes(products_with_codes(products, alias), vehicles, candidate_name, at)


def gold_from_codes(
    with_codes: DataFrame,
    vehicles: DataFrame,
    candidate_name: str = DEFAULT_CANDIDATE,
    at: datetime | None = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Gold from products already paired with their OEM codes (see
    ``products_with_codes``) and silver vehicles."""
    prefixed = prefix_columns(vehicles.drop("id"), "veiculo")
    joined = attach_matches(with_codes, prefixed, GOLD_CODE, "veiculo_codigo_fabricante")
    return stamp(tag(with_vehicle_id(joined), candidate_name=candidate_name), at=at)


def with_vehicle_id(rows: DataFrame) -> DataFrame:
    """Gold rows with the ``id`` of their vehicle, NULL without one.

    Hashes hardly shrink when compressed and would be half of what a join
    shuffles, so they are worked out again afterwards."""
    key = [GOLD_CODE if c == "codigo_fabricante" else f"veiculo_{c}" for c in VEHICLE_KEY]
    return rows.withColumn("veiculo_id", F.when(F.col("veiculo_complemento").isNotNull(), surrogate_key(key)))


def silver_alias(bronze: DataFrame) -> DataFrame:
    """Bronze alias rows with their names slugged again; rows unchanged."""
    return slug_columns(bronze)


def bronze(raw: DataFrame, at: datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Raw input as received plus ``dt_insert``, column names slugged."""
    return stamp(slug_columns(raw), at=at)


# -- reduced gold for reports -------------------------------------------------


class GoldParts:
    """The inputs of gold, for reports that only need distinct tuples.

    Gold multiplies each product by every vehicle of its OEM code, so a
    universal part becomes (products of that code) x (vehicles of that
    code) rows.  A report that counts distinct values, or groups by a few
    columns, needs only the distinct product-side tuples and the distinct
    vehicle-side tuples per code; ``tuples`` joins those instead of the
    full fan-out.  The result has exactly the distinct tuples of the same
    projection of gold, so distinct counts and group sets agree.
    """

    PRODUCT_SOURCE = {
        "produto_nome_sku": "nome_sku",
        "produto_fabricante": "fabricante",
        GOLD_ALIAS: "codigo",
        "produto_composicao": "composicao",
        "produto_categoria": "categoria",
    }
    VEHICLE_SOURCE = {
        "veiculo_ano": "ano",
        "veiculo_complemento": "complemento",
        "veiculo_marca": "marca",
        "veiculo_modelo": "modelo",
    }

    def __init__(self, catalog: DataFrame, alias: DataFrame, feed: DataFrame):
        self.catalog = catalog
        self.alias = alias
        self.feed = feed

    def product_side(self, cols: Sequence[str]) -> DataFrame:
        """Distinct (cols, OEM code) of gold's product part."""
        src = [self.PRODUCT_SOURCE[c] for c in cols]
        needed = sorted(set(src) | {"codigo"})
        products = self.catalog.select(*needed).distinct()
        lookup = self.alias.select("alias", "codigo_fabricante").distinct()
        with_code = resolve_alias(products, lookup, "codigo", "alias", "codigo_fabricante", GOLD_CODE)
        return with_code.select(*[F.col(s).alias(c) for s, c in zip(src, cols)], GOLD_CODE).distinct()

    def vehicle_side(self, cols: Sequence[str]) -> DataFrame:
        """Distinct (OEM code, cols) of silver vehicles."""
        src = [self.VEHICLE_SOURCE[c] for c in cols]
        rows = self.feed.where(F.col("complemento").isNotNull()).select("codigo_fabricante", *src)
        if "complemento" in src:
            # Distinct unsplit records first: the feed repeats them run after
            # run, and the explode should multiply only distinct ones.
            if set(SHARED_KEY) <= set(rows.columns):
                rows = by_vehicle(rows)
            rows = exploded_feed(rows.distinct())
        return rows.select(
            F.col("codigo_fabricante").alias("__code"), *[F.col(s).alias(c) for s, c in zip(src, cols)]
        ).distinct()

    def tuples(self, product_cols: Sequence[str] = (), vehicle_cols: Sequence[str] = ()) -> DataFrame:
        """Distinct gold tuples over ``product_cols``, the OEM code and
        ``vehicle_cols`` (gold column names).

        A plain left join is enough here: the vehicle side is already
        distinct per code, so even the universal part contributes at most
        one row per distinct vehicle tuple (bounded by the vehicle domain,
        not by feed volume)."""
        left = self.product_side(product_cols)
        if not vehicle_cols:
            return left
        right = self.vehicle_side(vehicle_cols)
        joined = left.join(right, left[GOLD_CODE] == right["__code"], "left")
        return joined.drop("__code")
