-- The (make, model) with most distinct OEM codes.
SELECT veiculo_marca AS marca, veiculo_modelo AS modelo, count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos
FROM gold WHERE veiculo_marca IS NOT NULL
GROUP BY veiculo_marca, veiculo_modelo
ORDER BY qtd_produtos DESC, marca ASC, modelo ASC NULLS LAST
LIMIT 1
