SELECT site_id, day AS last_day, sigma, min(forecast) AS lowest_forecast, min(bound) AS lowest_bound,
       min(day + horizon) FILTER (forecast < 12.5) AS first_dry_date,
       min(day + horizon) FILTER (bound < 12.5) AS first_risk_date
FROM (
    SELECT *, level + horizon * trend + season[horizon] AS forecast, sqrt(sse / n_days) AS sigma,
           forecast - 1.96 * sigma
               * sqrt(1 + coalesce(list_sum([pow(0.5 + j * 0.01, 2) FOR j IN range(1, horizon)]), 0)) AS bound
    FROM (SELECT *, unnest(range(1, 8))::INTEGER AS horizon FROM ({{smoothed_days}}) WHERE t = n_days)
)
GROUP BY ALL
