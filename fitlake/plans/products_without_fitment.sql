-- (catalogue item, OEM code) pairs whose code matches no vehicle.
SELECT produto_codigo_alias, produto_codigo_original_fabricante
FROM gold WHERE produto_codigo_original_fabricante IS NOT NULL
GROUP BY produto_codigo_alias, produto_codigo_original_fabricante
HAVING count(veiculo_id) = 0
