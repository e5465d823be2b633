-- Products with one catalogue code merged: the commonest value of every column.
, named AS (
    SELECT * EXCLUDE (codigo), lower(regexp_replace(codigo, '^\s+|\s+$', '', 'g')) AS codigo
    FROM silver_products_typed WHERE regexp_replace(codigo, '^\s+|\s+$', '', 'g') <> ''
),
texts AS (
    UNPIVOT (SELECT codigo, nome_sku, fabricante, composicao, categoria, posicao, material, lado, garantia_meses, diametro_mm,
        observacao, cor, voltagem, codigo_de_barras, aplicacao FROM named)
    ON COLUMNS(* EXCLUDE (codigo)) INTO NAME coluna VALUE valor
),
best_text AS (
    SELECT codigo, coluna, first(valor ORDER BY n DESC, valor) AS valor
    FROM (SELECT codigo, coluna, valor, count(*) AS n FROM texts WHERE regexp_replace(valor, '^\s+|\s+$', '', 'g') <> '' GROUP BY ALL)
    GROUP BY codigo, coluna
),
numbers AS (
    UNPIVOT (SELECT codigo, altura_cm, comprimento_cm, largura_cm, numero_de_espirais, peso_bruto_kg, peso_liquido_kg FROM named)
    ON COLUMNS(* EXCLUDE (codigo)) INTO NAME coluna VALUE valor
),
best_number AS (
    SELECT codigo, coluna, first(valor ORDER BY n DESC, valor) AS valor
    FROM (SELECT codigo, coluna, valor, count(*) AS n FROM numbers GROUP BY ALL) GROUP BY codigo, coluna
)
SELECT s.codigo, s.produtos,
    t.nome_sku, t.fabricante, t.composicao, t.categoria,
    m.altura_cm, m.comprimento_cm, m.largura_cm, m.numero_de_espirais, m.peso_bruto_kg, m.peso_liquido_kg,
    t.posicao, t.material, t.lado, t.garantia_meses, t.diametro_mm, t.observacao, t.cor, t.voltagem, t.codigo_de_barras, t.aplicacao
FROM (SELECT codigo, count(*) AS produtos FROM named GROUP BY codigo) s
LEFT JOIN (PIVOT best_text ON coluna IN ('nome_sku', 'fabricante', 'composicao', 'categoria', 'posicao', 'material', 'lado', 'garantia_meses',
    'diametro_mm', 'observacao', 'cor', 'voltagem', 'codigo_de_barras', 'aplicacao') USING first(valor) GROUP BY codigo) t ON s.codigo = t.codigo
LEFT JOIN (PIVOT best_number ON coluna IN ('altura_cm', 'comprimento_cm', 'largura_cm', 'numero_de_espirais', 'peso_bruto_kg', 'peso_liquido_kg')
    USING first(valor) GROUP BY codigo) m ON s.codigo = m.codigo
