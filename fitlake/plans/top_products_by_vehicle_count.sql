-- OEM codes ranked by distinct vehicles, rank <= 20 with ties.
SELECT * FROM (
    SELECT produto_codigo_original_fabricante, qtd_veiculos, rank() OVER (ORDER BY qtd_veiculos DESC) AS posicao
    FROM (
        SELECT produto_codigo_original_fabricante,
            count(DISTINCT (veiculo_marca, veiculo_modelo)) FILTER (WHERE veiculo_marca IS NOT NULL AND veiculo_modelo IS NOT NULL) AS qtd_veiculos
        FROM gold WHERE produto_codigo_original_fabricante IS NOT NULL
        GROUP BY produto_codigo_original_fabricante
    )
) WHERE posicao <= 20
