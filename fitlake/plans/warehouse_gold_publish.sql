-- The published gold rows.
SELECT produto_codigo_alias, produto_codigo_original_fabricante, produto_categoria,
    veiculo_ano, veiculo_marca, veiculo_modelo
FROM gold
