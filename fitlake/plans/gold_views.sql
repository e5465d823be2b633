-- Reference definitions of the silver and gold tables, in plain SQL over
-- the raw tables (DuckDB dialect), used to test the Spark jobs.  Every
-- reference query is this WITH list followed by its own SELECT.
WITH
products AS (
    SELECT DISTINCT nome_sku, fabricante, codigo, composicao, categoria FROM catalog_rows
),
product_codes AS (
    SELECT p.*, a.codigo_fabricante AS produto_codigo_original_fabricante
    FROM products p LEFT JOIN code_aliases a ON p.codigo = a.alias
),
measure_lines AS (
    SELECT c.*, replace(regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g'), ',', '.') AS texto_virgula
    FROM catalog_rows c
),
silver_products AS (
    SELECT nome_sku, fabricante, codigo, composicao, categoria,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Altura (cm)') AS altura_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Comprimento (cm)') AS comprimento_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Largura (cm)') AS largura_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Número de Espirais') AS espirais_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Peso Bruto (kg)') AS peso_bruto_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Peso Líquido (kg)') AS peso_liquido_raw,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Posição') AS posicao,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Material') AS material,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Lado') AS lado,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Garantia (meses)') AS garantia_meses,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Diâmetro (mm)') AS diametro_mm,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Observação') AS observacao,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Cor') AS cor,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Voltagem') AS voltagem,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Código de Barras') AS codigo_de_barras,
        min(valor_atributo) FILTER (WHERE nome_atributo = 'Aplicação') AS aplicacao
    FROM catalog_rows
    GROUP BY nome_sku, fabricante, codigo, composicao, categoria
),
silver_products_typed AS (
    SELECT nome_sku, fabricante, codigo, composicao, categoria,
        CASE WHEN regexp_full_match(replace(regexp_replace(altura_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(altura_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS altura_cm,
        CASE WHEN regexp_full_match(replace(regexp_replace(comprimento_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(comprimento_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS comprimento_cm,
        CASE WHEN regexp_full_match(replace(regexp_replace(largura_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(largura_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS largura_cm,
        CASE WHEN regexp_full_match(replace(regexp_replace(espirais_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(espirais_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS numero_de_espirais,
        CASE WHEN regexp_full_match(replace(regexp_replace(peso_bruto_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(peso_bruto_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS peso_bruto_kg,
        CASE WHEN regexp_full_match(replace(regexp_replace(peso_liquido_raw, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(replace(regexp_replace(peso_liquido_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS FLOAT) END AS peso_liquido_kg,
        aplicacao, codigo_de_barras, cor, diametro_mm, garantia_meses, lado, material, observacao, posicao, voltagem
    FROM silver_products
),
vehicle_tokens AS (
    SELECT f.lote, f.coletado_em, f.ano, t.token AS complemento, f.codigo_fabricante, f.fabricante, f.marca, f.modelo
    FROM fitment_feed f, unnest(string_split(f.complemento, '|')) AS t(token)
    WHERE f.complemento IS NOT NULL
),
silver_vehicles AS (
    SELECT ano, complemento, codigo_fabricante, fabricante, marca, modelo,
        sha256(
            coalesce(CAST(length(CAST(ano AS VARCHAR)) AS VARCHAR) || ':' || CAST(ano AS VARCHAR), 'N') ||
            coalesce(CAST(length(complemento) AS VARCHAR) || ':' || complemento, 'N') ||
            coalesce(CAST(length(codigo_fabricante) AS VARCHAR) || ':' || codigo_fabricante, 'N') ||
            coalesce(CAST(length(marca) AS VARCHAR) || ':' || marca, 'N') ||
            coalesce(CAST(length(modelo) AS VARCHAR) || ':' || modelo, 'N')
        ) AS id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ano, complemento, codigo_fabricante, marca, modelo
            ORDER BY lote DESC, coletado_em DESC, fabricante DESC NULLS LAST) AS rn
        FROM vehicle_tokens
    ) WHERE rn = 1
),
gold AS (
    SELECT pc.nome_sku AS produto_nome_sku, pc.fabricante AS produto_fabricante,
        pc.codigo AS produto_codigo_alias, pc.composicao AS produto_composicao,
        pc.categoria AS produto_categoria, pc.produto_codigo_original_fabricante,
        v.ano AS veiculo_ano, v.complemento AS veiculo_complemento, v.fabricante AS veiculo_fabricante,
        v.marca AS veiculo_marca, v.modelo AS veiculo_modelo, v.id AS veiculo_id
    FROM product_codes pc
    LEFT JOIN silver_vehicles v ON pc.produto_codigo_original_fabricante = v.codigo_fabricante
)
