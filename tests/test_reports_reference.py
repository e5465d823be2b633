"""Reports and gold-derived jobs against their reference SQL."""

from __future__ import annotations

import pytest

from fitlake.plans import reports
from fitlake.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

REPORT_JOBS = [
    "unique_products",
    "products_per_category",
    "vehicles_per_product",
    "top_vehicle",
    "top_vehicle_as_written",
    "top_year",
    "top_year_as_written",
    "top_vehicles_k",
    "top_products_by_vehicle_count",
    "parts_per_make",
    "parts_per_vehicle_variant",
    "parts_per_year_and_make",
    "fitment_year_span",
    "products_per_manufacturer",
    "vehicle_parts_index",
    "products_without_fitment",
    "gold_fanout_by_product",
    "category_vehicle_coverage",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference(spark, mid_dir, name):
    job = getattr(reports, name)
    assert_same_rows(job(spark, mid_dir), reference_sql(name), mid_dir)


@pytest.mark.parametrize("name", ["unique_products", "vehicles_per_product", "top_vehicle", "top_year_as_written"])
def test_report_on_odd_tables(spark, odd_dir, name):
    job = getattr(reports, name)
    assert_same_rows(job(spark, odd_dir), reference_sql(name), odd_dir)
