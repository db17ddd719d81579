WITH taken AS (
    SELECT DISTINCT sighting_id, gate_key,
           CASE WHEN regexp_full_match(seen_value, '[+-]?[0-9]+')
                THEN try_cast(seen_value AS INTEGER) END AS sequence_no
    FROM sightings
    WHERE kind = 'seen' AND lower(compare_mode) = 'int'
), compared AS (
    SELECT *, max(sequence_no) OVER (
        PARTITION BY gate_key ORDER BY sighting_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_sequence_no
    FROM taken
)
SELECT *, CASE WHEN sequence_no IS NULL THEN 'error'
               WHEN old_sequence_no IS NULL THEN 'new'
               WHEN sequence_no > old_sequence_no THEN 'updated'
               ELSE 'same' END AS status
FROM compared
