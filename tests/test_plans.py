"""Physical-plan checks: filters reach the scans, scans read only the
columns they need, no Python runs in the report plans, the gold join is
skew-splittable and top-k does not sort globally."""

from __future__ import annotations

from fitlake.plans import feed_checks, inputs, pipeline, reports
from fitlake.plans.layers import gold, silver_alias, silver_products, vehicle_batch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    for job in (reports.unique_products, reports.vehicles_per_product, reports.top_vehicle, reports.parts_per_make):
        plan = plan_of(job(spark, small_dir))
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    plan = plan_of(reports.top_year(spark, small_dir))
    feed_scans = [line for line in plan.splitlines() if "fitment_feed" in line]
    assert feed_scans, plan
    assert any("IsNotNull(complemento)" in line for line in feed_scans)
    # The year report needs code, year, make and the variant list only.
    for line in feed_scans:
        schema = line.split("ReadSchema:")[-1]
        assert "coletado_em" not in schema and "lote:" not in schema and "modelo" not in schema


def test_gold_join_is_inner_plus_unmatched(spark, small_dir):
    products = silver_products(inputs.catalog(spark, small_dir))
    table = gold(products, silver_alias(inputs.aliases(spark, small_dir)), vehicle_batch(inputs.feed(spark, small_dir)))
    logical = table._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in logical and "LeftAnti" in logical
    assert "Join LeftOuter, (produto_codigo_original_fabricante" not in logical


def test_top_k_uses_take_ordered(spark, small_dir):
    plan = plan_of(reports.top_vehicles_k(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Window" in plan


def test_hot_oem_code_is_split_by_adaptive_execution(spark, mid_dir):
    """The universal part's vehicles land in one shuffle partition; with
    broadcast off and thresholds scaled down to this data size, adaptive
    execution splits that partition of the gold inner join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        vehicles = vehicle_batch(inputs.feed(spark, mid_dir)).checkpoint()
        products = silver_products(inputs.catalog(spark, mid_dir)).checkpoint()
        table = gold(products, silver_alias(inputs.aliases(spark, mid_dir)), vehicles)
        table.collect()
        final = plan_of(table)
        assert "SortMergeJoin(skew=true) [produto_codigo_original_fabricante" in final
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_feed_checks_shuffle_the_feed_once(spark, small_dir):
    feed = inputs.feed(spark, small_dir)
    for check in (feed_checks.batch_duplicate_keys_of, feed_checks.vehicle_key_history_of, feed_checks.vehicle_batch):
        plan = plan_of(check(feed))
        assert plan.count("Exchange hashpartitioning") == 1, plan


def test_exact_duplicates_are_counted_after_the_shuffle(spark, small_dir):
    plan = plan_of(feed_checks.feed_exact_duplicates_of(inputs.feed(spark, small_dir)))
    assert plan.count("FileScan") == 1 and "Aggregate" not in plan.rpartition("Exchange")[2], plan


def test_sql_gold_does_not_sort_vehicles(spark, small_dir, scratch):
    plan = plan_of(pipeline.gold_sql_view(spark, small_dir, lake=scratch))
    assert "ShuffledHashJoin [produto_codigo_original_fabricante" in plan, plan


def test_stored_vehicles_hold_no_hashes(spark, small_dir, scratch):
    _, _, vehicles, root = pipeline.stored_silver(spark, small_dir, scratch)
    assert "id" in vehicles.columns and "id" not in pipeline.stored_vehicles(spark, root).current().columns


def test_lote_diff_counts_gaps_and_missing_makers(spark):
    # Made up for the test: A pauses in run 2, B loses its manufacturer, run 3 sends no row, C comes last.
    sent = [(1, "A", "x"), (1, "B", "x"), (2, "B", None), (4, "A", "x"), (4, "B", None), (5, "A", "y"), (5, "B", None), (5, "C", None)]
    columns = "lote bigint, coletado_em timestamp, ano bigint, codigo_fabricante string, complemento string, fabricante string, marca string, modelo string"
    feed = spark.createDataFrame([(lote, None, None, code, "t", maker, None, None) for lote, code, maker in sent], columns)
    got = {(r.lote, r.mudanca): r.chaves for r in feed_checks.feed_lote_diff_of(feed).collect()}
    want = {2: (0, 1, 1), 3: (0, 1, 0), 4: (2, 0, 0), 5: (1, 0, 1)}
    assert got == {(lote, what): n for lote, counts in want.items() for what, n in zip(("added", "removed", "changed"), counts)}
