-- Keys and value types of the record objects.
, objs AS (
    SELECT unnest(json_extract(corpo, '$[*]')) AS e FROM feed_payloads
    WHERE status_http = 200 AND json_valid(corpo) AND json_type(corpo) = 'ARRAY'
),
objects AS (SELECT e FROM objs WHERE json_type(e) = 'OBJECT'),
kv AS (SELECT e, unnest(json_keys(e)) AS chave FROM objects)
SELECT chave, count(*) AS objetos,
    count(*) FILTER (WHERE json_type(e, '$."' || chave || '"') = 'VARCHAR') AS texto,
    count(*) FILTER (WHERE json_type(e, '$."' || chave || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numero,
    count(*) FILTER (WHERE json_type(e, '$."' || chave || '"') = 'NULL') AS nulo,
    (SELECT count(*) FROM objects) - count(*) AS faltando
FROM kv GROUP BY chave
