-- Ingest summary per workbook.
SELECT arquivo, count(*) AS linhas,
    count(DISTINCT (nome_sku, fabricante, codigo, composicao, categoria)) AS produtos,
    count(DISTINCT nome_atributo) AS atributos,
    count(*) FILTER (WHERE codigo IS NULL) AS sem_codigo,
    count(*) FILTER (WHERE nome_atributo IS NULL) AS sem_atributo,
    count(*) FILTER (WHERE nome_atributo IN ('Altura (cm)', 'Comprimento (cm)', 'Largura (cm)', 'Número de Espirais', 'Peso Bruto (kg)', 'Peso Líquido (kg)')
        AND valor_atributo IS NOT NULL AND regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g') <> ''
        AND NOT regexp_full_match(texto_virgula, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalidas,
    count(*) - count(DISTINCT (arquivo, nome_sku, fabricante, codigo, composicao, categoria, nome_atributo, valor_atributo)) AS repetidas
FROM measure_lines GROUP BY arquivo
