SELECT DISTINCT * EXCLUDE (message_id, ingested_at) FROM wide_deals
