WITH fields AS (
    SELECT *
    FROM state_writes
    WHERE op = 'del' OR (op = 'set' AND field_value IS NOT NULL)
    QUALIFY op = 'set'
        AND row_number() OVER (PARTITION BY state_key, field_name ORDER BY write_id DESC) = 1
)
SELECT state_key, field_name, split_part(state_key, ':', 1) AS key_space, field_value, write_id
FROM fields
