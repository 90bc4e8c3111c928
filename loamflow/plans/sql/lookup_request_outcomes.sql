WITH requests AS ({{checked_requests}}),
matches AS (
    SELECT request_id, count(*) AS n, max(date) AS newest_date
    FROM requests JOIN ({{feed}}) ON {{request_matches}}
    GROUP BY ALL
)
SELECT request_id, status, CASE WHEN status = 200 THEN coalesce(n, 0) END AS n_matching, newest_date,
       n_matching > 30 AS truncated
FROM requests LEFT JOIN matches USING (request_id)
