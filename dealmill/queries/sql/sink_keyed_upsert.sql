SELECT * FROM wide_deals WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, message_id DESC) = 1
