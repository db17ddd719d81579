WITH deciding AS (
    SELECT DISTINCT *, translate(reply_body, '[]', '') AS unbracketed
    FROM site_replies WHERE attempt IN (1, 2)
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY attempt = max(attempt) OVER request
        AND count(*) FILTER (http_code BETWEEN 200 AND 299) OVER request = 0
)
SELECT DISTINCT request_id, replied_at::DATE AS log_date, replied_at AS refused_at, kind, site_name,
       endpoint, delivered_key, content_key, feed_key, http_code,
       CASE WHEN NOT starts_with(reply_body, '[') THEN reply_body
            WHEN NOT json_valid(unbracketed) THEN NULL
            WHEN json_type(unbracketed, '$.message') <> 'OBJECT' THEN unbracketed ->> '$.message'
       END AS reason
FROM site_requests JOIN deciding USING (request_id) LEFT JOIN subscribers USING (sub_key)
WHERE attempt = 2 OR kind = 'media'
