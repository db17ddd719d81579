SELECT gate_key, count(*) AS est_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM sightings
GROUP BY gate_key
QUALIFY est_rows > 0.005 * total_rows
