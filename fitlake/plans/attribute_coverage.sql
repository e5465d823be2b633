-- Products, filled cells, lines and unreadable lines per attribute.
SELECT nome_atributo, count(*) AS produtos,
    count(*) FILTER (WHERE cell IS NOT NULL AND (NOT medida OR regexp_full_match(replace(regexp_replace(cell, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS com_valor,
    sum(n) AS linhas, sum(bad) AS invalidas
FROM (
    SELECT nome_atributo, min(valor_atributo) AS cell, count(*) AS n,
        nome_atributo IN ('Altura (cm)', 'Comprimento (cm)', 'Largura (cm)', 'Número de Espirais', 'Peso Bruto (kg)', 'Peso Líquido (kg)') AS medida,
        count(*) FILTER (WHERE nome_atributo IN ('Altura (cm)', 'Comprimento (cm)', 'Largura (cm)', 'Número de Espirais', 'Peso Bruto (kg)', 'Peso Líquido (kg)')
            AND valor_atributo IS NOT NULL AND regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g') <> ''
            AND NOT regexp_full_match(texto_virgula, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS bad
    FROM measure_lines WHERE nome_atributo IS NOT NULL
    GROUP BY nome_sku, fabricante, codigo, composicao, categoria, nome_atributo
) GROUP BY nome_atributo
