-- Model-year span per OEM code.
SELECT produto_codigo_original_fabricante, min(veiculo_ano) AS ano_min, max(veiculo_ano) AS ano_max,
    count(DISTINCT veiculo_ano) AS anos
FROM gold WHERE produto_codigo_original_fabricante IS NOT NULL
GROUP BY produto_codigo_original_fabricante
