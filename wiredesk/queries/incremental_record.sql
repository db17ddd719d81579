WITH accepted AS (
    SELECT DISTINCT * FROM site_requests JOIN site_replies USING (request_id)
    WHERE attempt IN (1, 2) AND http_code BETWEEN 200 AND 299
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
), members AS (
    SELECT request_id, name, coalesce(body -> ('$.' || name), body -> ('$[0].' || name)) AS member
    FROM (
        SELECT request_id, name, TRY_CAST(if(name = 'id', reply_body, payload) AS JSON) AS body
        FROM accepted, unnest(['id', 'title', 'post_id', 'guid', 'name']) AS wanted(name)
    )
), recordable AS (
    SELECT * FROM accepted JOIN (
        SELECT request_id, map(list(name), list(member ->> '$')) AS found
        FROM members WHERE json_type(member) NOT IN ('OBJECT', 'ARRAY') GROUP BY request_id
    ) USING (request_id)
    WHERE found['id'] IS NOT NULL
), writes AS (
    SELECT request_id, delivered_key AS state_key,
           unnest(['id', 'location', 'title', check_field]) AS field_name,
           unnest([found['id'], reply_location, found['title'], check_value]) AS field_value,
           unnest(range(4)) AS step
    FROM recordable WHERE kind IN ('post', 'post_update')
    UNION ALL
    SELECT request_id,
           replace(delivered_key || ':image:' || coalesce(found['guid'], 'null'), 'http://', ''),
           unnest(['id', 'location', 'postid', 'guid', 'name', 'complete']),
           unnest([found['id'], reply_location, found['post_id'], found['guid'], found['name'],
                   'false']),
           0
    FROM recordable WHERE kind = 'media' AND found['post_id'] IS NOT NULL
)
SELECT state_key, field_name, field_value, request_id
FROM writes
WHERE starts_with(state_key, 'delivered:') AND field_name IS NOT NULL AND field_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state_key, field_name ORDER BY request_id DESC, step DESC
) = 1
