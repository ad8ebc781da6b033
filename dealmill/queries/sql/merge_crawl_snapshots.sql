SELECT deals.* EXCLUDE (response_id, entry_no),
       count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM flatten_deals AS deals JOIN feed_pages ON feed_pages.response_id = deals.response_id
GROUP BY ALL
