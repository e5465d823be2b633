"""The raw input tables of the lake, read from one folder.

``fitment_feed``  landed feed records, one per record per sync run.
``feed_payloads`` raw HTTP responses of the feed.
``catalog_rows``  catalogue workbook lines (one attribute of one product).
``code_aliases``  catalogue code to OEM code list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitlake.plans.layers import GoldParts
from fitlake.sources.tables import read_source


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "fitment_feed")


def payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "feed_payloads")


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "catalog_rows")


def aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "code_aliases")


def gold_parts(spark: SparkSession, source_dir: str) -> GoldParts:
    return GoldParts(catalog(spark, source_dir), aliases(spark, source_dir), feed(spark, source_dir))
