SELECT *, row_number() OVER (PARTITION BY provider_name ORDER BY category) AS position
FROM (
    SELECT provider_name, category, COLUMNS('^merchant_'), number_sold FROM conform_deals
    WHERE provider_name <> ''
    QUALIFY row_number() OVER (
        PARTITION BY provider_name, category
        ORDER BY (updated_at, id, ingested_at, message_id) DESC) = 1
)
