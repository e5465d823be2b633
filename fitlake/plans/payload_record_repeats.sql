-- Decoded records, distinct records and re-fetched pages per sync run.
, recs AS (
    SELECT lote,
        CASE WHEN json_type(e, '$.Ano') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.Ano') AS BIGINT)
             WHEN json_type(e, '$.Ano') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.Ano'), '[0-9]+')
                 THEN TRY_CAST(json_extract_string(e, '$.Ano') AS BIGINT) END AS ano,
        json_extract_string(e, '$."Código Fabricante"') AS codigo_fabricante,
        json_extract_string(e, '$.Complemento') AS complemento,
        json_extract_string(e, '$.Fabricante') AS fabricante,
        json_extract_string(e, '$.Marca') AS marca,
        json_extract_string(e, '$.Modelo') AS modelo
    FROM (
        SELECT lote, unnest(json_extract(corpo, '$[*]')) AS e FROM feed_payloads
        WHERE status_http = 200 AND json_valid(corpo) AND json_type(corpo) = 'ARRAY'
    )
),
per_run AS (
    SELECT lote, count(*) AS registros,
        count(DISTINCT (ano, codigo_fabricante, complemento, fabricante, marca, modelo)) AS distintos
    FROM recs GROUP BY lote
),
pages AS (
    SELECT lote, count(*) FILTER (WHERE n > 1) AS paginas_repetidas
    FROM (SELECT lote, url, count(*) AS n FROM feed_payloads GROUP BY lote, url) GROUP BY lote
)
SELECT p.lote, coalesce(r.registros, 0) AS registros, coalesce(r.distintos, 0) AS distintos,
    coalesce(r.registros - r.distintos, 0) AS repetidos, p.paginas_repetidas
FROM pages p LEFT JOIN per_run r ON p.lote = r.lote
