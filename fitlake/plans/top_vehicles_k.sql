-- Vehicles ranked by distinct OEM codes, rank <= 10 with ties.
SELECT * FROM (
    SELECT marca, modelo, qtd_produtos, rank() OVER (ORDER BY qtd_produtos DESC) AS posicao
    FROM (
        SELECT veiculo_marca AS marca, veiculo_modelo AS modelo,
            count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos
        FROM gold WHERE veiculo_marca IS NOT NULL GROUP BY veiculo_marca, veiculo_modelo
    )
) WHERE posicao <= 10
