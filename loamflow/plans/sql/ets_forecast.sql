SELECT site_id, horizon, day + horizon AS date, level + horizon * trend + season[horizon] AS forecast
FROM (SELECT *, unnest(range(1, 8))::INTEGER AS horizon FROM ({{smoothed_days}}) WHERE t = n_days)
