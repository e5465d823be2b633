-- Product attributes with two or more values and the kept one.
SELECT nome_sku, fabricante, codigo, composicao, categoria, nome_atributo,
    count(DISTINCT valor_atributo) AS valores, min(valor_atributo) AS escolhido
FROM catalog_rows WHERE nome_atributo IS NOT NULL
GROUP BY nome_sku, fabricante, codigo, composicao, categoria, nome_atributo
HAVING count(DISTINCT valor_atributo) >= 2
