-- Records of the 200 JSON-array responses, one row per array element.
SELECT
    CASE WHEN json_type(e, '$.Ano') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.Ano') AS BIGINT)
         WHEN json_type(e, '$.Ano') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.Ano'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(e, '$.Ano') AS BIGINT) END AS ano,
    json_extract_string(e, '$."Código Fabricante"') AS codigo_fabricante,
    json_extract_string(e, '$.Complemento') AS complemento,
    json_extract_string(e, '$.Fabricante') AS fabricante,
    json_extract_string(e, '$.Marca') AS marca,
    json_extract_string(e, '$.Modelo') AS modelo,
    TIMESTAMP '2026-01-01 00:00:00' AS dt_insert
FROM (
    SELECT unnest(json_extract(corpo, '$[*]')) AS e
    FROM feed_payloads
    WHERE status_http = 200 AND json_valid(corpo) AND json_type(corpo) = 'ARRAY'
)
