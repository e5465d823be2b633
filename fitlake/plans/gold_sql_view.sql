-- Gold through two left joins.
SELECT produto_codigo_alias, produto_categoria, produto_codigo_original_fabricante,
    veiculo_ano, veiculo_complemento, veiculo_marca, veiculo_modelo
FROM gold
