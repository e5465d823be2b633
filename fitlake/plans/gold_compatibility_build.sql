-- The full gold table with every column.
SELECT sp.nome_sku AS produto_nome_sku, sp.fabricante AS produto_fabricante, sp.codigo AS produto_codigo_alias,
    sp.composicao AS produto_composicao, sp.categoria AS produto_categoria,
    sp.altura_cm AS produto_altura_cm, sp.comprimento_cm AS produto_comprimento_cm, sp.largura_cm AS produto_largura_cm,
    sp.numero_de_espirais AS produto_numero_de_espirais, sp.peso_bruto_kg AS produto_peso_bruto_kg,
    sp.peso_liquido_kg AS produto_peso_liquido_kg, sp.aplicacao AS produto_aplicacao,
    sp.codigo_de_barras AS produto_codigo_de_barras, sp.cor AS produto_cor, sp.diametro_mm AS produto_diametro_mm,
    sp.garantia_meses AS produto_garantia_meses, sp.lado AS produto_lado, sp.material AS produto_material,
    sp.observacao AS produto_observacao, sp.posicao AS produto_posicao, sp.voltagem AS produto_voltagem,
    TIMESTAMP '2026-01-01 00:00:00' AS produto_dt_insert,
    a.codigo_fabricante AS produto_codigo_original_fabricante,
    v.ano AS veiculo_ano, v.complemento AS veiculo_complemento, v.fabricante AS veiculo_fabricante,
    v.marca AS veiculo_marca, v.modelo AS veiculo_modelo,
    CASE WHEN v.id IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' END AS veiculo_dt_insert,
    v.id AS veiculo_id, 'fitlake' AS candidate_name, TIMESTAMP '2026-01-01 00:00:00' AS dt_insert
FROM silver_products_typed sp
LEFT JOIN code_aliases a ON sp.codigo = a.alias
LEFT JOIN silver_vehicles v ON a.codigo_fabricante = v.codigo_fabricante
