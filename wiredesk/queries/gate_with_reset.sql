WITH taken AS (
    SELECT DISTINCT sighting_id, gate_key, kind, if(kind = 'reset', '', seen_value) AS digest
    FROM sightings
    WHERE kind = 'reset'
       OR (kind = 'seen' AND lower(compare_mode) = 'content' AND seen_value IS NOT NULL)
), compared AS (
    SELECT *, lag(digest) OVER by_key AS previous, lag(kind) OVER by_key AS previous_kind
    FROM taken
    WINDOW by_key AS (PARTITION BY gate_key ORDER BY sighting_id)
)
SELECT sighting_id, gate_key, coalesce(previous, '') AS old_value,
       CASE WHEN previous IS NULL THEN 'new'
            WHEN previous <> digest THEN 'updated'
            ELSE 'same' END AS status,
       coalesce(previous_kind = 'reset', false) AS after_reset
FROM compared
WHERE kind = 'seen'
