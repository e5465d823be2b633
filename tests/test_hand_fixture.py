"""End to end on a hand-sized catalogue, alias list and feed.

The rows are made up for the test: six products (one with a NULL
packaging, one without alias, one whose OEM code fits nothing), an alias
list with a shared code and a retired code, and feed records with an empty
variant list, an empty middle token, a NULL variant list, a NULL model and
an unknown part.  The feed arrives as a JSON response so the decoder is
exercised too.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fitlake.plans import reports
from fitlake.plans.layers import GoldParts, gold, silver_alias, silver_products, vehicle_batch
from fitlake.plans.pipeline import bronze_vehicles_of
from fitlake.functions.keys import surrogate_key

CATALOG = [
    ("Mola A", "Acme", "A1", "Par", "Suspensão", "Altura (cm)", "12,5"),
    ("Mola A", "Acme", "A1", "Par", "Suspensão", "Peso Bruto (kg)", "1,25"),
    ("Mola A", "Acme", "A1", "Par", "Suspensão", "Número de Espirais", "7"),
    ("Mola A2", "Acme", "A2", "Unidade", "Suspensão", "Peso Líquido (kg)", "0,35"),
    ("Disco B", "Beta", "B1", None, "Freio", "Largura (cm)", "1.234,5"),
    ("Disco B", "Beta", "B1", None, "Freio", "Posição", "Dianteira"),
    ("Pastilha C", "Beta", "C1", "Jogo", "Freio", "Comprimento (cm)", "n/d"),
    ("Filtro D", "Gama", "D1", "Unidade", "Motor", "Altura (cm)", "8"),
    ("Vela E", "Gama", "E1", "Jogo", "Ignição", "Altura (cm)", "9,5"),
]
ALIASES = [("A1", "OA"), ("A2", "OA"), ("B1", "OB"), ("C1", "OC"), ("E1", "OE"), ("Z9", "OZ")]
FEED = [
    {"Ano": 2010, "Código Fabricante": "OA", "Complemento": "1.0|1.6", "Fabricante": "Acme", "Marca": "Fiat", "Modelo": "Uno"},
    {"Ano": 2010, "Código Fabricante": "OB", "Complemento": "1.0", "Fabricante": "Beta", "Marca": "Fiat", "Modelo": "Uno"},
    {"Ano": 2010, "Código Fabricante": "OC", "Complemento": "", "Fabricante": "Beta", "Marca": "Fiat", "Modelo": "Uno"},
    {"Ano": 2012, "Código Fabricante": "OA", "Complemento": "GL||GT", "Fabricante": "Acme", "Marca": "VW", "Modelo": "Gol"},
    {"Ano": 2015, "Código Fabricante": "OB", "Complemento": None, "Fabricante": "Beta", "Marca": "Ford", "Modelo": "Ka"},
    {"Ano": 2013, "Código Fabricante": "OB", "Complemento": "Base", "Fabricante": "Beta", "Marca": "Audi", "Modelo": None},
    {"Ano": 2011, "Código Fabricante": "OX", "Complemento": "LT", "Fabricante": "Delta", "Marca": "GM", "Modelo": "Onix"},
]
AT = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    catalog = spark.createDataFrame(
        [("wb.xlsx", *r) for r in CATALOG],
        "arquivo string, nome_sku string, fabricante string, codigo string, composicao string, "
        "categoria string, nome_atributo string, valor_atributo string",
    )
    alias = spark.createDataFrame(ALIASES, "alias string, codigo_fabricante string")
    payloads = spark.createDataFrame(
        [(1, 1, "page-1", 200, AT, json.dumps(FEED, ensure_ascii=False))],
        "payload_id long, lote long, url string, status_http int, recebido_em timestamp, corpo string",
    )
    records = bronze_vehicles_of(payloads, keep=["lote", "recebido_em"]).withColumnRenamed("recebido_em", "coletado_em")
    return catalog, alias, records


def test_silver_layers(spark, tables):
    catalog, alias, feed = tables
    products = silver_products(catalog.drop("arquivo"))
    assert products.count() == 6
    cells = {r.codigo: r for r in products.collect()}
    assert cells["A1"].altura_cm == pytest.approx(12.5)
    assert cells["B1"].largura_cm is None and cells["B1"].composicao is None
    assert cells["C1"].comprimento_cm is None
    vehicles = vehicle_batch(feed)
    assert vehicles.count() == 9
    plain_null = feed.select(F.explode(F.split("complemento", r"\|", -1)).alias("complemento"), "ano", "codigo_fabricante", "marca", "modelo")
    ids = plain_null.select(surrogate_key(["ano", "complemento", "codigo_fabricante", "marca", "modelo"], "concat").alias("id"))
    assert ids.where("id is null").count() == 1


def test_gold_and_reports(spark, tables):
    catalog, alias, feed = tables
    table = gold(silver_products(catalog.drop("arquivo")), silver_alias(alias), vehicle_batch(feed))
    per_code = dict(table.groupBy("produto_codigo_alias").count().collect())
    assert per_code == {"A1": 5, "A2": 5, "B1": 2, "C1": 1, "D1": 1, "E1": 1}
    parts = GoldParts(catalog, alias, feed)
    for source in (table, parts.tuples(["produto_categoria"], ["veiculo_marca", "veiculo_modelo", "veiculo_ano"])):
        assert reports.count_unique_products(source).first()[0] == 4
        assert dict(reports.count_products_per_category(source).collect()) == {
            "Freio": 2, "Ignição": 1, "Motor": 0, "Suspensão": 1,
        }
        assert [tuple(r) for r in reports.count_vehicles_per_product(source).collect()] == [
            ("OA", 2), ("OB", 1), ("OC", 1), ("OE", 0),
        ]
        assert tuple(reports.top_vehicle_as_written_of(source).first()) == ("VW", "Uno", 3)
        assert tuple(reports.top_vehicle_of(source).first()) == ("Fiat", "Uno", 3)
        assert tuple(reports.top_year_as_written_of(source).first()) == (2013, 3)
        assert tuple(reports.top_year_of(source).first()) == (2010, 3)


def test_reports_on_empty_gold(spark, tables):
    catalog, alias, feed = tables
    empty = gold(silver_products(catalog.drop("arquivo")), silver_alias(alias), vehicle_batch(feed)).limit(0)
    assert reports.top_vehicle_of(empty).count() == 0
    assert [tuple(r) for r in reports.top_year_as_written_of(empty).collect()] == [(None, None)]
