SELECT site_id, received_date, len(delays) AS n_messages,
       delays[ceil(n_messages * 50 / 100)::BIGINT] AS delay_p50, delays[ceil(n_messages * 95 / 100)::BIGINT] AS delay_p95,
       delays[-1] AS delay_max,
       len([delay FOR delay IN delays IF delay > 3600]) AS n_late, len([delay FOR delay IN delays IF delay < 0]) AS n_early
FROM (
    SELECT site_id, make_timestamp(epoch_us(received_at))::DATE AS received_date,
           list_sort(list((epoch_us(received_at) - epoch_us(reading_at)) / 1e6)) AS delays
    FROM ({{feed}})
    WHERE site_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
