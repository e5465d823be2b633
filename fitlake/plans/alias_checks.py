"""Checks over the alias list (``code_aliases``): conflicting and shared
OEM codes, and groups of interchangeable catalogue codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.functions.numbers import strip_edges
from fitlake.operators.graph import bipartite_components
from fitlake.plans import inputs


def alias_conflicts_of(alias: DataFrame) -> DataFrame:
    """Aliases mapped to two or more distinct OEM codes."""
    return (
        alias.where(F.col("alias").isNotNull())
        .groupBy("alias")
        .agg(F.count_distinct("codigo_fabricante").alias("codigos"), F.count(F.lit(1)).alias("linhas"))
        .where(F.col("codigos") >= 2)
    )


def shared_oem_codes_of(alias: DataFrame) -> DataFrame:
    """OEM codes that two or more distinct aliases stand for."""
    return (
        alias.where(F.col("codigo_fabricante").isNotNull())
        .groupBy("codigo_fabricante")
        .agg(F.count_distinct("alias").alias("aliases"), F.count(F.lit(1)).alias("linhas"))
        .where(F.col("aliases") >= 2)
    )


def interchangeable_part_groups_of(alias: DataFrame) -> DataFrame:
    """Connected components of the alias/OEM-code graph.

    One row per distinct alias: ``grupo`` the smallest alias of its
    component, ``tamanho`` its number of aliases, ``codigos`` its number of
    OEM codes.  Lines with a blank OEM code add no edge."""
    named = alias.where(F.col("alias").isNotNull())
    edges = named.where(F.col("codigo_fabricante").isNotNull() & (strip_edges("codigo_fabricante") != ""))
    edges = edges.select("alias", "codigo_fabricante")
    labels = bipartite_components(edges, "alias", "codigo_fabricante", left_nodes=named.select("alias"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    codes = (
        edges.join(labels, "alias")
        .groupBy("component")
        .agg(F.count_distinct("codigo_fabricante").alias("codigos"))
    )
    out = labels.join(sizes, "component").join(codes, "component", "left")
    return out.select(
        "alias", F.col("component").alias("grupo"), "tamanho", F.coalesce("codigos", F.lit(0)).cast("bigint").alias("codigos")
    )


def alias_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue codes the alias list maps to more than one OEM code."""
    return alias_conflicts_of(inputs.aliases(spark, source_dir))


def shared_oem_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """OEM codes several catalogue codes stand for."""
    return shared_oem_codes_of(inputs.aliases(spark, source_dir))


def interchangeable_part_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of catalogue codes connected through shared OEM codes."""
    return interchangeable_part_groups_of(inputs.aliases(spark, source_dir))
