-- Measurement lines with a present but unreadable value.
SELECT arquivo, nome_sku, codigo, nome_atributo, valor_atributo FROM measure_lines
WHERE nome_atributo IN ('Altura (cm)', 'Comprimento (cm)', 'Largura (cm)', 'Número de Espirais', 'Peso Bruto (kg)', 'Peso Líquido (kg)')
  AND valor_atributo IS NOT NULL AND regexp_replace(valor_atributo, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_full_match(texto_virgula, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
