-- After the incremental refresh silver products equal the full build.
SELECT nome_sku, fabricante, codigo, composicao, categoria, altura_cm, peso_bruto_kg, peso_liquido_kg, posicao, observacao
FROM silver_products_typed
