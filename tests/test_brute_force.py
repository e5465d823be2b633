"""Jobs whose result SQL cannot state directly, checked against plain
Python over the same tables, exact round trips, error bounds or held-out
accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fitlake.plans import alias_checks, classifier, estimates, inputs, pipeline, reports
from fitlake.plans.layers import silver_products
from fitlake.plans.layers import silver_products
from fitlake.plans.reference_sql import reference_sql
from tests.compare import duckdb_frame


def _components(rows):
    """Union-find over alias/OEM-code edges."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    aliases = set()
    edges = []
    for alias, code in rows:
        if alias is None:
            continue
        aliases.add(alias)
        find(("a", alias))
        if code is not None and code.strip() != "":
            edges.append((alias, code))
            union(("a", alias), ("c", code))
    members = defaultdict(set)
    codes = defaultdict(set)
    for alias in aliases:
        members[find(("a", alias))].add(alias)
    for alias, code in edges:
        codes[find(("a", alias))].add(code)
    return {
        alias: (min(members[find(("a", alias))]), len(members[find(("a", alias))]), len(codes[find(("a", alias))]))
        for alias in aliases
    }


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_interchangeable_groups_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in inputs.aliases(spark, folder).collect()]
    want = _components(rows)
    got = {r.alias: (r.grupo, r.tamanho, r.codigos) for r in alias_checks.interchangeable_part_groups(spark, folder).collect()}
    assert got == want


def test_interchangeable_groups_follow_long_chains(spark):
    # A chain a0-c0-a1-c1-... links every alias; made up for the test.
    rows = [(f"a{i:02d}", f"c{i:02d}") for i in range(12)] + [(f"a{i + 1:02d}", f"c{i:02d}") for i in range(11)]
    rows += [("solo", None), ("blank", "  "), (None, "c00")]
    df = spark.createDataFrame(rows, "alias string, codigo_fabricante string")
    got = {r.alias: (r.grupo, r.tamanho, r.codigos) for r in alias_checks.interchangeable_part_groups_of(df).collect()}
    assert got == _components(rows)
    assert got["a11"] == ("a00", 12, 12) and got["blank"] == ("blank", 1, 0)


def test_product_fitment_list_matches_python(spark, mid_dir):
    gold = duckdb_frame(reference_sql("unique_products").split("\nSELECT count(DISTINCT")[0] + "\nSELECT * FROM gold", mid_dir)
    cols = gold[["produto_codigo_original_fabricante", "veiculo_marca", "veiculo_modelo", "veiculo_ano"]].astype(object)
    cols = cols.where(cols.notna(), None)
    want = defaultdict(set)
    for code, marca, modelo, ano in cols.itertuples(index=False):
        if code is None:
            continue
        want[code]
        if marca is not None:
            want[code].add((marca, modelo, None if ano is None else int(ano)))

    def order(v):
        return (v[0], v[1] is None, v[1] or "", v[2] is None, v[2] or 0)

    got = {r[0]: (r[1], r[2]) for r in reports.product_fitment_list(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for code, vehicles in want.items():
        listed = [(v.marca, v.modelo, v.ano) for v in got[code][0]]
        assert listed == sorted(vehicles, key=order)
        assert got[code][1] == len(vehicles)


def test_approximate_reports_within_bounds(spark, mid_dir):
    exact = reports.unique_products(spark, mid_dir).first()[0]
    approx = estimates.approx_unique_products(spark, mid_dir).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    ex = dict(reports.vehicles_per_product(spark, mid_dir).collect())
    ap = dict(estimates.approx_vehicles_per_product(spark, mid_dir).collect())
    assert set(ex) == set(ap)
    for code, n in ex.items():
        assert abs(ap[code] - n) <= max(1, 0.05 * n)
        assert n != 0 or ap[code] == 0


def test_approx_quantiles_rank_bounds(spark, mid_dir):
    products = silver_products(inputs.catalog(spark, mid_dir))
    values = defaultdict(list)
    for cat, w in products.select("categoria", "peso_bruto_kg").where("peso_bruto_kg is not null").collect():
        values[cat].append(w)
    got = estimates.approx_measure_quantiles(spark, mid_dir).collect()
    assert {r.categoria for r in got} == set(values)
    for r in got:
        v = sorted(values[r.categoria])
        assert r.n == len(v)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target, tol = math.ceil(q * len(v)), max(1, 0.01 * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert any(abs(k - target) <= tol for k in ranks)


def test_approx_top_vehicles_bounds(spark, mid_dir):
    feed = inputs.feed(spark, mid_dir)
    total = feed.count()
    counts = Counter((r.marca, r.modelo) for r in feed.select("marca", "modelo").collect())
    got = {(r.marca, r.modelo): r.linhas_aprox for r in estimates.approx_top_vehicles(spark, mid_dir).collect()}
    for pair, n in counts.items():
        if n >= 0.02 * total:
            assert pair in got
        if n < 0.01 * total:
            assert pair not in got
    for pair, n in got.items():
        assert abs(n - counts[pair]) <= 0.005 * total


def test_sample_is_repeatable_and_stratified(spark, mid_dir):
    first = estimates.fitment_sample_by_make(spark, mid_dir, seed=3)
    second = estimates.fitment_sample_by_make(spark, mid_dir, seed=3)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, second.collect()), key=str)
    assert len(set(rows)) == len(rows)
    population = pipeline.vehicle_batch(inputs.feed(spark, mid_dir)).drop("dt_insert", "id")
    per_make = Counter(r.marca for r in population.select("marca").collect())
    kept = Counter(r[4] for r in rows)
    for make, n in per_make.items():
        assert abs(kept.get(make, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    same_row = None
    for c in population.columns:
        part = first[c].eqNullSafe(population[c])
        same_row = part if same_row is None else same_row & part
    assert first.join(population, same_row, "left_anti").count() == 0


def test_classifier_held_out_accuracy(spark, mid_dir):
    result, accuracy = classifier.sku_category_classifier_of(inputs.catalog(spark, mid_dir))
    assert accuracy >= 0.9
    assert result.where("categoria_prevista is null").count() == 0
    training = set(r[0] for r in inputs.catalog(spark, mid_dir).select("categoria").distinct().collect() if r[0])
    assert {r[0] for r in result.select("categoria_prevista").distinct().collect()} <= training
    expected = inputs.catalog(spark, mid_dir).select("nome_sku", "fabricante", "codigo", "composicao", "categoria").distinct()
    targets = expected.where(F.col("categoria").isNull() | classifier.held_out())
    assert result.count() == targets.count()


def test_classifier_accuracy_with_missing_names(spark, odd_dir):
    result, accuracy = classifier.sku_category_classifier_of(inputs.catalog(spark, odd_dir))
    assert accuracy >= 0.9
    assert result.where("categoria_prevista is null").count() == 0


def test_absent_attributes_are_null_columns(spark, small_dir):
    lines = inputs.catalog(spark, small_dir)
    full = silver_products(lines)
    part = silver_products(lines.where("nome_atributo is null or nome_atributo <> 'Peso Bruto (kg)'"))
    assert part.schema == full.schema
    assert part.where("peso_bruto_kg is not null").count() == 0


def test_vehicle_jobs_ignore_what_earlier_runs_left(spark, small_dir, scratch):
    first = pipeline.silver_vehicles_upsert(spark, small_dir, lake=scratch).count()
    table = pipeline.vehicles_table(spark, scratch)
    stale = table.current().limit(1).withColumn("id", F.lit("left by an earlier run"))
    pipeline.merge_into_vehicles(table, stale)
    assert table.current().count() == first + 1
    assert pipeline.silver_vehicles_upsert(spark, small_dir, lake=scratch).count() == first


def test_warehouse_reports_equal_the_report_jobs(spark, mid_dir):
    got = dict(pipeline.warehouse_reports(spark, mid_dir).collect())
    top_year = reports.top_year(spark, mid_dir).first()
    assert got == {
        "unique_products": reports.unique_products(spark, mid_dir).first()[0],
        "vehicles_per_product": reports.vehicles_per_product(spark, mid_dir).count(),
        "top_vehicle": reports.top_vehicle(spark, mid_dir).first()["qtd_produtos"],
        "top_year": top_year["qtd_produtos"],
        "top_year_year": top_year["veiculo_ano"],
    }


def test_current_history_versions_equal_silver(spark, odd_dir):
    from fitlake.plans import feed_checks

    history = feed_checks.vehicle_key_history(spark, odd_dir)
    current = history.where("vigente").drop("desde_lote", "ate_lote", "vigente")
    silver = pipeline.vehicle_batch(inputs.feed(spark, odd_dir)).select(*current.columns)
    assert current.exceptAll(silver).count() == 0 and silver.exceptAll(current).count() == 0
    assert history.where("ate_lote < desde_lote").count() == 0


def test_code_collisions_on_made_up_spellings(spark):
    from fitlake.plans.catalog_checks import catalog_code_collisions_of

    # Made-up catalogue codes: three spellings of one code, one clean code.
    catalog = spark.createDataFrame(
        [("ab-1",), (" AB-1",), ("Ab-1 ",), ("cd-2",), (None,)], "codigo string"
    )
    alias = spark.createDataFrame([("ab-1", "X"), ("ab-1", "Y"), (" AB-1", "X"), ("cd-2", "Z")], "alias string, codigo_fabricante string")
    got = {r.codigo: (r.forma, r.grafias, r.linhas_alias) for r in catalog_code_collisions_of(catalog, alias).collect()}
    assert got == {"ab-1": ("ab-1", 3, 2), " AB-1": ("ab-1", 3, 1), "Ab-1 ": ("ab-1", 3, 0)}
