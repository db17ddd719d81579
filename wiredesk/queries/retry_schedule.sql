WITH outcomes AS (
    SELECT q.request_id, q.delivered_key, q.kind, q.endpoint, q.pos, s.site_name,
           coalesce(b.replied_at, a.replied_at) AS decided_at,
           CASE WHEN a.http_code BETWEEN 200 AND 299 OR b.http_code BETWEEN 200 AND 299
                THEN 'accepted'
                WHEN b.attempt = 2 OR (a.attempt = 1 AND q.kind = 'media') THEN 'fatal'
                ELSE 'pending' END AS outcome
    FROM site_requests q
    LEFT JOIN subscribers s USING (sub_key)
    LEFT JOIN site_replies a ON a.request_id = q.request_id AND a.attempt = 1
    LEFT JOIN site_replies b ON b.request_id = q.request_id AND b.attempt = 2
    GROUP BY ALL
), last_three AS (
    SELECT site_name, outcome FROM outcomes WHERE outcome <> 'pending' AND site_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY request_id DESC) <= 3
), paused AS (
    SELECT site_name, true AS is_paused FROM last_three
    GROUP BY site_name HAVING count(*) FILTER (outcome = 'fatal') = 3
), tasks AS (
    SELECT *, count(*) FILTER (outcome = 'fatal') OVER task AS refusals
    FROM outcomes
    WINDOW task AS (PARTITION BY delivered_key, kind, endpoint, pos)
    QUALIFY request_id = max(request_id) OVER task AND outcome = 'fatal'
        AND NOT bool_or(kind = 'post' AND outcome = 'accepted') OVER task
), timed AS (
    SELECT *, decided_at + to_hours(least(1 << least(refusals - 1, 5), 24)) AS due_at,
           due_at <= (SELECT max(replied_at) FROM site_replies) AS is_due
    FROM tasks LEFT JOIN paused USING (site_name)
)
SELECT request_id, delivered_key, kind, site_name, refusals, due_at,
       CASE WHEN NOT is_due THEN 'wait'
            WHEN is_paused IS NULL THEN 'send'
            WHEN request_id = min(request_id) OVER (PARTITION BY site_name, is_due) THEN 'probe'
            ELSE 'held' END AS action
FROM timed
