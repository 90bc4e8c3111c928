SELECT request_id, (row_number() OVER (PARTITION BY request_id {{newest_first}}))::INTEGER AS row_rank, stored.*
FROM ({{checked_requests}}) JOIN ({{enrich_messages}}) stored ON {{request_matches}}
QUALIFY row_rank <= 30
