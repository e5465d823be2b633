-- Distinct OEM codes per product category, empty categories kept.
SELECT produto_categoria, count(DISTINCT produto_codigo_original_fabricante) AS qtd_produto
FROM gold GROUP BY produto_categoria
