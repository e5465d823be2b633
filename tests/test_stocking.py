"""The starter list equals a plain search, item by item."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fitlake.plans.reference_sql import gold_views
from fitlake.plans.stocking import starter_list_of, stock_starter_list
from tests.compare import duckdb_frame

COLUMNS = ["produto_categoria", "produto_codigo_alias", "veiculo_marca", "veiculo_modelo", "veiculo_ano"]


def plain_list(fits, k):
    """All lists, from tuples without a None."""
    items = defaultdict(lambda: defaultdict(set))
    for category, code, *vehicle in fits:
        items[category][code].add(tuple(vehicle))
    out = []
    for category, sets in items.items():
        total, covered = len(set().union(*sets.values())), set()
        for place in range(1, k + 1):
            code = min(sets, key=lambda c: (-len(sets[c] - covered), c.encode()))
            new = sets[code] - covered
            if not new:
                break
            covered |= new
            out.append((category, place, code, len(new), len(covered), total))
    return sorted(out)


def listed(df):
    names = ["produto_categoria", "posicao", "produto_codigo_alias", "novos", "cobertos", "total"]
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_ties_gaps_and_repeats(spark):
    # Made up for the test: "b" and "a" fit the same cars; "d" adds one car, "e" none.
    fits = [("x", c, "m", "n", y) for c, years in {"b": (1, 2, 3), "a": (1, 2, 3), "d": (3, 4), "e": (4,)}.items() for y in years]
    fits += [("y", "b", "m", "n", 1), ("y", "é", "m", "n", 2), ("y", "z", "m", "o", 2)] * 2
    odd = [(None, "a", "m", "n", 9), ("x", None, "m", "n", 9), ("x", "a", None, "n", 9), ("x", "a", "m", None, 9), ("x", "a", "m", "n", None)]
    table = spark.createDataFrame(fits + odd, ", ".join(f"{c} {'bigint' if c.endswith('ano') else 'string'}" for c in COLUMNS))
    assert listed(starter_list_of(table, 20)) == plain_list(fits, 20)
    assert listed(starter_list_of(table, 1)) == plain_list(fits, 1)
    assert listed(starter_list_of(table.limit(0), 3)) == []


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_catalogue(spark, request, folder):
    source = request.getfixturevalue(folder)
    wanted = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)
    fits = duckdb_frame(f"{gold_views()} SELECT DISTINCT {', '.join(COLUMNS)} FROM gold WHERE {wanted}", source)
    assert listed(stock_starter_list(spark, source)) == plain_list(fits.itertuples(index=False, name=None), 20)
