SELECT message_id, slot, page, deals.* EXCLUDE (response_id)
FROM expand_fetch_messages
JOIN latest_responses AS responses ON responses.url = page_url
JOIN flatten_deals AS deals ON deals.response_id = responses.response_id
