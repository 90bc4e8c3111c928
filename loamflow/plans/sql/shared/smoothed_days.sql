-- The smoothing state after each day t of a site's series, with alpha 0.5, beta 0.01 and gamma 0.1.
-- season[1] is the term of day t + 1.
WITH RECURSIVE
means AS (SELECT site_id, day, avg(value) AS y FROM ({{moisture}}) GROUP BY ALL),
spans AS (
    SELECT site_id, min(day) AS first_day, max(day) - min(day) + 1 AS n_days FROM means GROUP BY ALL HAVING n_days >= 14
),
calendar AS (SELECT *, first_day + (t - 1)::INTEGER AS day FROM (SELECT *, unnest(range(1, n_days + 1)) AS t FROM spans)),
series AS (
    SELECT c.site_id, c.t, c.day, c.n_days, a.day = c.day AS observed,
           CASE WHEN observed THEN a.y ELSE a.y + (b.y - a.y) * (c.day - a.day) / (b.day - a.day) END AS y
    FROM calendar c
    ASOF JOIN means a ON a.site_id = c.site_id AND a.day <= c.day
    ASOF JOIN means b ON b.site_id = c.site_id AND b.day >= c.day
),
starts AS (SELECT site_id, list(y ORDER BY t) AS ys, list_avg(ys[1:7]) AS level FROM series GROUP BY site_id),
states AS (
    SELECT site_id, 0::BIGINT AS t, level, (list_avg(ys[8:14]) - level) / 7 AS trend,
           [y - level FOR y IN ys[1:7]] AS season, 0::DOUBLE AS sse
    FROM starts
    UNION ALL
    SELECT site_id, t + 1, level + trend + 0.5 * e, trend + 0.01 * e,
           list_append(season[2:], season[1] + 0.1 * e), sse + e * e
    FROM (SELECT s.*, y - (level + trend + season[1]) AS e
          FROM states s JOIN series ON series.site_id = s.site_id AND series.t = s.t + 1)
)
SELECT * FROM states JOIN series USING (site_id, t)
