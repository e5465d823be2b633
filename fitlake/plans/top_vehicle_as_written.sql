-- Independent maxima over the per-vehicle counts.
SELECT max(veiculo_marca) AS marca, max(veiculo_modelo) AS modelo, max(qtd_produtos) AS qtd_produtos
FROM (
    SELECT veiculo_marca, veiculo_modelo, count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos
    FROM gold WHERE veiculo_marca IS NOT NULL GROUP BY veiculo_marca, veiculo_modelo
)
