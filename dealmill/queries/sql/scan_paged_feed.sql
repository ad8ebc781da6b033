SELECT url, response_id, fetched_at, status, body
FROM latest_responses WHERE url IN (SELECT page_url FROM expand_fetch_messages)
