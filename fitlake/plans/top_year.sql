-- The model year with most distinct OEM codes (rows with a make).
SELECT veiculo_ano, count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos
FROM gold WHERE veiculo_marca IS NOT NULL
GROUP BY veiculo_ano
ORDER BY qtd_produtos DESC, veiculo_ano ASC NULLS LAST
LIMIT 1
