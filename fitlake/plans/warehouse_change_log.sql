-- Gold rows that the latest sync run added or removed, with their number of copies.
, newest AS (SELECT max(lote) AS lote FROM fitment_feed),
earlier AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY ano, complemento, codigo_fabricante, marca, modelo
            ORDER BY lote DESC, coletado_em DESC, fabricante DESC NULLS LAST) AS rn
        FROM vehicle_tokens t WHERE lote < (SELECT lote FROM newest)
    ) WHERE rn = 1
),
sides AS (
    SELECT produto_codigo_alias, produto_categoria, produto_codigo_original_fabricante, veiculo_ano, veiculo_complemento,
        veiculo_fabricante, veiculo_marca, veiculo_modelo, 1 AS n FROM gold
    UNION ALL
    SELECT pc.codigo, pc.categoria, pc.produto_codigo_original_fabricante, v.ano, v.complemento, v.fabricante, v.marca, v.modelo, -1
    FROM product_codes pc LEFT JOIN earlier v ON pc.produto_codigo_original_fabricante = v.codigo_fabricante
)
SELECT (SELECT lote FROM newest) AS lote, produto_codigo_alias, produto_categoria, produto_codigo_original_fabricante, veiculo_ano,
    veiculo_complemento, veiculo_fabricante, veiculo_marca, veiculo_modelo, CAST(sum(n) AS BIGINT) AS variacao
FROM sides GROUP BY ALL HAVING sum(n) <> 0
