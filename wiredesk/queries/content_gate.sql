WITH taken AS (
    SELECT DISTINCT sighting_id, gate_key, seen_value
    FROM sightings
    WHERE kind = 'seen' AND lower(compare_mode) = 'content' AND seen_value IS NOT NULL
), compared AS (
    SELECT *, lag(seen_value) OVER (PARTITION BY gate_key ORDER BY sighting_id) AS previous
    FROM taken
)
SELECT sighting_id, gate_key, seen_value, coalesce(previous, '') AS old_value,
       CASE WHEN previous IS NULL THEN 'new'
            WHEN previous <> seen_value THEN 'updated'
            ELSE 'same' END AS status
FROM compared
