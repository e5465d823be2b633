-- Vehicles and OEM codes covered per product category.
SELECT produto_categoria,
    count(DISTINCT (veiculo_marca, veiculo_modelo)) FILTER (WHERE veiculo_marca IS NOT NULL AND veiculo_modelo IS NOT NULL) AS veiculos,
    count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem
FROM gold GROUP BY produto_categoria
