SELECT *, row_number() OVER (PARTITION BY price ORDER BY discount_percentage DESC, category) AS position
FROM (
    SELECT * EXCLUDE (message_id, ingested_at) FROM conform_deals
    QUALIFY row_number() OVER (
        PARTITION BY price, discount_percentage, category
        ORDER BY (updated_at, id, ingested_at, message_id) DESC) = 1
)
