-- Latest year beside the highest per-year count.
SELECT max(veiculo_ano) AS veiculo_ano, max(qtd_produtos) AS qtd_produtos
FROM (
    SELECT veiculo_ano, count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos
    FROM gold WHERE veiculo_marca IS NOT NULL GROUP BY veiculo_ano
)
