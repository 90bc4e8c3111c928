SELECT message_id, rule, make_timestamp(epoch_us(received_at)) AS received_at,
       id, site_id, probe_id, probe_measure, local_time, observed, threshold
FROM ({{feed}}), {{breaches}}
WHERE unit = '%VWC'
