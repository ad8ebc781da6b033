SELECT *, row_number() OVER (PARTITION BY discount_percentage ORDER BY price) AS position
FROM (
    SELECT * EXCLUDE (message_id, ingested_at) FROM conform_deals
    QUALIFY row_number() OVER (
        PARTITION BY discount_percentage, price
        ORDER BY (updated_at, id, ingested_at, message_id) DESC) = 1
)
