-- Distinct OEM codes per vehicle variant, matched gold rows only.
SELECT veiculo_marca, veiculo_modelo, veiculo_ano, veiculo_complemento,
    count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem
FROM gold WHERE veiculo_id IS NOT NULL
GROUP BY veiculo_marca, veiculo_modelo, veiculo_ano, veiculo_complemento
