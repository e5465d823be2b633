-- Distinct non-NULL OEM codes in gold.
SELECT count(DISTINCT produto_codigo_original_fabricante) AS qtd_produtos FROM gold
