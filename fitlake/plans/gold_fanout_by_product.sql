-- Gold rows per catalogue code and its share of all gold rows.
SELECT produto_codigo_alias, count(*) AS linhas,
    count(DISTINCT produto_codigo_original_fabricante) AS codigos_oem,
    CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM gold) AS fracao
FROM gold GROUP BY produto_codigo_alias
