WITH days AS (SELECT * FROM ({{smoothed_days}}) WHERE observed AND t >= 14)
SELECT site_id, horizon, count(*) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(naive_miss)) AS naive_mae
FROM (
    SELECT origin.site_id, (target.t - origin.t)::INTEGER AS horizon,
           origin.level + horizon * origin.trend + origin.season[horizon] - target.y AS miss,
           origin.y - target.y AS naive_miss
    FROM days origin JOIN days target ON origin.site_id = target.site_id AND target.t - origin.t BETWEEN 1 AND 7
)
GROUP BY ALL
