SELECT page_url, count(*) AS requests, coalesce(verdict, 'no_response') AS reason, status
FROM expand_fetch_messages
LEFT JOIN latest_responses ON url = page_url
LEFT JOIN filter_usable_pages USING (response_id)
WHERE verdict IS NULL OR verdict IN ('failed', 'bad_json')
GROUP BY ALL
