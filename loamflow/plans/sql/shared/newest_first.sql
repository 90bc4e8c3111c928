ORDER BY date DESC NULLS LAST, local_time DESC NULLS LAST, id NULLS LAST, message_id
