-- Pages fetched more than once.
SELECT url, count(*) AS respostas, count(DISTINCT corpo) AS corpos, min(payload_id) AS primeiro_id
FROM feed_payloads GROUP BY url HAVING count(*) >= 2
