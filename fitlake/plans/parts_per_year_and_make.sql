-- Distinct OEM codes per (year, make).
SELECT veiculo_ano, veiculo_marca, count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem
FROM gold WHERE veiculo_marca IS NOT NULL GROUP BY veiculo_ano, veiculo_marca
