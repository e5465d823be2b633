-- Weights and coil counts rounded to one place on their 32-bit values.
SELECT nome_sku, fabricante, codigo, composicao, categoria,
    CAST(round(CAST(peso_bruto_kg AS DOUBLE), 1) AS FLOAT) AS peso_bruto_kg,
    CAST(round(CAST(peso_liquido_kg AS DOUBLE), 1) AS FLOAT) AS peso_liquido_kg,
    CAST(round(CAST(numero_de_espirais AS DOUBLE), 1) AS FLOAT) AS numero_de_espirais
FROM silver_products_typed
