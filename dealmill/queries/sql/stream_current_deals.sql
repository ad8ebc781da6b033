SELECT * FROM current_deals JOIN (
    SELECT id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen FROM wide_deals GROUP BY id
) USING (id)
