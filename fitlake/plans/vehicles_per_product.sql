-- Distinct (make, model) pairs, both non-NULL, per OEM code.
SELECT produto_codigo_original_fabricante,
    count(DISTINCT (veiculo_marca, veiculo_modelo)) FILTER (WHERE veiculo_marca IS NOT NULL AND veiculo_modelo IS NOT NULL) AS qtd_veiculos
FROM gold WHERE produto_codigo_original_fabricante IS NOT NULL
GROUP BY produto_codigo_original_fabricante
ORDER BY qtd_veiculos DESC, produto_codigo_original_fabricante
