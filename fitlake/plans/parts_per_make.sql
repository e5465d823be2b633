-- Per make: distinct OEM codes, catalogue items and models.
SELECT veiculo_marca, count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem,
    count(DISTINCT produto_codigo_alias) AS itens, count(DISTINCT veiculo_modelo) AS modelos
FROM gold WHERE veiculo_marca IS NOT NULL GROUP BY veiculo_marca
