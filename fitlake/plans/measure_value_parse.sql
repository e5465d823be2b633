-- Each raw measurement value under both parsing rules.
SELECT valor_atributo, count(*) AS linhas,
    CASE WHEN regexp_full_match(any_value(texto_virgula), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(any_value(texto_virgula) AS FLOAT) END AS valor_virgula,
    CASE WHEN regexp_full_match(replace(replace(regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(replace(replace(regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.') AS FLOAT) END AS valor_milhar
FROM measure_lines
WHERE nome_atributo IN ('Altura (cm)', 'Comprimento (cm)', 'Largura (cm)', 'Número de Espirais', 'Peso Bruto (kg)', 'Peso Líquido (kg)')
  AND valor_atributo IS NOT NULL
GROUP BY valor_atributo
