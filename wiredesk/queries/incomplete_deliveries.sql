WITH outcomes AS (
    SELECT q.request_id, q.sub_key, q.kind, q.delivered_key, q.sent_at,
           CASE WHEN a.http_code BETWEEN 200 AND 299 THEN 'ok'
                WHEN b.http_code BETWEEN 200 AND 299 THEN 'retried'
                WHEN b.attempt = 2 OR (a.attempt = 1 AND q.kind = 'media') THEN 'fatal'
                ELSE 'pending' END AS outcome
    FROM site_requests q
    LEFT JOIN site_replies a ON a.request_id = q.request_id AND a.attempt = 1
    LEFT JOIN site_replies b ON b.request_id = q.request_id AND b.attempt = 2
    GROUP BY ALL
), deliveries AS (
    SELECT delivered_key,
           count(*) FILTER (kind = 'post') AS post_requests,
           count(*) FILTER (kind = 'post' AND outcome IN ('ok', 'retried')) AS accepted_posts,
           count(*) FILTER (kind <> 'post' AND outcome IN ('fatal', 'pending')) AS open_followups,
           max(sent_at) AS last_sent_at
    FROM outcomes
    GROUP BY delivered_key
)
SELECT delivered_key,
       CASE accepted_posts WHEN 0 THEN 'undelivered' WHEN 1 THEN 'partial'
            ELSE 'posted_twice' END AS problem,
       post_requests, accepted_posts, open_followups, last_sent_at
FROM deliveries
WHERE post_requests > 0 AND (accepted_posts <> 1 OR open_followups > 0)
