-- Catalogue items per (make, model, year).
SELECT veiculo_marca, veiculo_modelo, veiculo_ano, produto_codigo_alias,
    count(DISTINCT veiculo_complemento) AS variantes,
    count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem
FROM gold WHERE veiculo_marca IS NOT NULL
GROUP BY veiculo_marca, veiculo_modelo, veiculo_ano, produto_codigo_alias
