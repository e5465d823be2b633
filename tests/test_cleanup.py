"""Catalogue clean-up jobs against plain Python, on rows made up here."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from fitlake.plans import cleanup

FEED = "codigo_fabricante string, marca string, modelo string, ano long, complemento string, fabricante string, lote long"


def made_up(spark, seed):
    random = np.random.RandomState(seed)
    pick = lambda *values: values[random.randint(len(values))]
    alias = [(f"a{random.randint(25)}", pick(*(f"O{random.randint(12)}" for _ in range(4)), None, " ", "")) for _ in range(30)] + [(None, "O1"), ("a1", "O1"), ("a1", "O1")]
    feed = [
        (pick(*(f"O{random.randint(12)}" for _ in range(4)), None, " "), pick("m1", "m2", None), pick("x", "y", None), pick(2001, 2002, None), pick("v", "", None), "f", 1)
        for _ in range(120)
    ]
    return alias, feed, spark.createDataFrame(alias, "alias string, codigo_fabricante string"), spark.createDataFrame(feed, FEED)


def plain_gains(alias, feed):
    codes = defaultdict(set)
    for a, c in alias:
        if a is not None:
            codes[a] |= {c} if c and c.strip() else set()
    group = {a: a for a in codes}
    moved = True
    while moved:
        moved = False
        for a in codes:
            for b in codes:
                if codes[a] & codes[b] and group[a] > group[b]:
                    group[a], moved = group[b], True
    fits = {a: {(f[1], f[2], f[3]) for f in feed if f[0] in codes[a] and f[1] is not None and f[4] is not None} for a in codes}
    out = set()
    for a in codes:
        others = Counter(v for b in codes if group[b] == group[a] for v in fits[b])
        out |= {(a, *v, group[a], n) for v, n in others.items() if v not in fits[a]}
    return out


def test_interchange_gains_complete_every_group(spark):
    for seed in (1,):
        alias, feed, alias_rows, feed_rows = made_up(spark, seed)
        got = [tuple(r) for r in cleanup.interchange_fitment_gains_of(alias_rows, feed_rows).collect()]
        want = plain_gains(alias, feed)
        assert len(got) == len(set(got)) and set(got) == want and want
        added = [(f"+{a}{v}", *v, "v", "f", 1) for a, *v, _, _ in want]
        more = feed_rows.unionByName(spark.createDataFrame(added, FEED))
        lines = alias_rows.unionByName(spark.createDataFrame([(r[0], f"+{r[0]}{list(r[1:4])}") for r in want], alias_rows.schema))
        assert cleanup.interchange_fitment_gains_of(lines, more).count() == 0


def test_golden_records_take_the_commonest_values(spark):
    from fitlake.plans.layers import silver_products

    rows = [
        ("Disco A", "F1", " Ab1", "Par", "Freios", "Peso Bruto (kg)", "2,5"), ("Disco B", "f1", "AB1", "Par", " ", "Peso Bruto (kg)", "1,5"),
        ("Disco B", "F1", "ab1", "Kit", "Freios", "Cor", "azul"), ("Disco A", "F1", "ab1 ", "Kit", None, "Cor", ""),
        ("Lona", None, "STRASSE", None, None, None, None), ("Lona", None, "straße", None, None, None, None), ("x", "y", " ", "z", "w", "Cor", "c"),
    ]
    names = "nome_sku string, fabricante string, codigo string, composicao string, categoria string, nome_atributo string, valor_atributo string"
    lines = spark.createDataFrame(rows + rows[:2], names)
    got = {r.codigo: r for r in cleanup.product_golden_records_of(silver_products(lines)).collect()}
    one = got["ab1"]
    assert set(got) == {"ab1", "strasse"} and (one.produtos, got["strasse"].produtos) == (4, 2)
    assert (one.nome_sku, one.fabricante, one.composicao, one.categoria) == ("Disco A", "F1", "Kit", "Freios")
    assert (one.peso_bruto_kg, one.cor, one.posicao, got["strasse"].fabricante) == (1.5, "azul", None, None)


def test_makers_compare_without_case_and_spaces(spark):
    catalog = spark.createDataFrame([("a", " Bosch  Ltd"), ("b", "Acme"), ("c", " "), ("b", None)], "codigo string, fabricante string")
    alias = spark.createDataFrame([("a", "O1"), ("b", "O1"), ("c", "O1"), ("b", "O1"), ("b", "O2")], "alias string, codigo_fabricante string")
    feed = spark.createDataFrame([("O1", "m", "x", 1, "v", "BOSCH ltd", 1), ("O1", "m", None, 1, "v", "bosch ltd ", 2), ("O2", "m", "x", 1, None, "z", 1)], FEED)
    got = [tuple(r) for r in cleanup.alias_maker_conflicts_of(catalog, alias, feed).orderBy("codigo_fabricante").collect()]
    assert got == [("b", "O1", ["acme"], ["bosch ltd"], 1), ("b", "O2", ["acme"], ["z"], 0)]
