SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at) AS position
FROM (
    SELECT * EXCLUDE (message_id, ingested_at) FROM conform_deals
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_at ORDER BY ingested_at DESC, message_id DESC) = 1
)
