SELECT (row_number() OVER ({{newest_first}}))::INTEGER AS row_rank, * FROM ({{enrich_messages}})
