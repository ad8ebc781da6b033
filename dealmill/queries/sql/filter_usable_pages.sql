SELECT response_id,
       CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
            WHEN page IS NULL THEN 'bad_json'
            WHEN entries IS NULL THEN 'empty'
            ELSE 'usable' END AS verdict,
       coalesce(entries, 0)::INT AS deal_count,
       reported_total
FROM parsed_pages
LEFT JOIN (SELECT response_id, count(*) AS entries FROM page_entries GROUP BY ALL) USING (response_id)
