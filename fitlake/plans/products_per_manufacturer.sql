-- OEM codes and vehicles per catalogue part manufacturer.
SELECT produto_fabricante, count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem,
    count(DISTINCT (veiculo_marca, veiculo_modelo)) FILTER (WHERE veiculo_marca IS NOT NULL AND veiculo_modelo IS NOT NULL) AS veiculos
FROM gold GROUP BY produto_fabricante
