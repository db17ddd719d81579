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
), named AS (
    SELECT coalesce(site_name, 'unknown') AS site_name, kind AS request_kind, outcome
    FROM outcomes LEFT JOIN subscribers USING (sub_key)
)
SELECT site_name, coalesce(request_kind, 'all') AS kind, grouping(request_kind) = 1 AS is_total,
       count(*) AS requests,
       count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'retried') AS retried_count,
       count(*) FILTER (outcome = 'fatal') AS fatal_count,
       count(*) FILTER (outcome = 'pending') AS pending_count,
       (ok_count + retried_count) / nullif(requests - pending_count, 0) AS success_rate
FROM named
GROUP BY GROUPING SETS ((site_name, request_kind), (site_name))
