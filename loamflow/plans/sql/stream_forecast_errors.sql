SELECT site_id, date, horizon, forecast, count(*) AS n_readings, avg(value) AS actual, avg(value) - forecast AS error
FROM (SELECT site_id, day AS date, value FROM ({{feed}}) WHERE {{is_plausible_moisture}})
JOIN ({{ets_forecast}}) USING (site_id, date)
GROUP BY site_id, date, horizon, forecast
