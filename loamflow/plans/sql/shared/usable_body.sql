CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END
