-- Keys occurring on two or more rows of one run.
SELECT lote, ano, complemento, codigo_fabricante, marca, modelo, count(*) AS linhas, count(DISTINCT fabricante) AS fabricantes
FROM vehicle_tokens GROUP BY lote, ano, complemento, codigo_fabricante, marca, modelo HAVING count(*) >= 2
