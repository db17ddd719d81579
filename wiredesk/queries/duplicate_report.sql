WITH fields AS (
    SELECT *
    FROM state_writes
    WHERE op = 'del' OR (op = 'set' AND field_value IS NOT NULL)
    QUALIFY op = 'set'
        AND row_number() OVER (PARTITION BY state_key, field_name ORDER BY write_id DESC) = 1
), records AS (
    SELECT state_key, split_part(state_key, ':', 3) AS site_name,
           coalesce(max(field_value) FILTER (field_name = 'id'), 'null')
               || ', pubkey: ' || state_key || ' title:'
               || coalesce(max(field_value) FILTER (field_name = 'title'), 'null') AS line
    FROM fields
    WHERE starts_with(state_key, 'delivered:')
      AND NOT regexp_matches(state_key, ':(category|image):')
    GROUP BY state_key
)
SELECT *, row_number() OVER by_site AS line_no,
       coalesce(lower(left(line, 5)) = lower(left(lag(line) OVER by_site, 5)), false) AS flagged
FROM records
WINDOW by_site AS (PARTITION BY site_name ORDER BY line, state_key)
