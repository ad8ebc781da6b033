WITH watches AS (
    SELECT user_id, deal_id, min(event_time) AS favorited_at
    FROM usable_interactions WHERE action_type = 'favorite' GROUP BY ALL
), based AS (
    SELECT watches.*, updated_at AS base_updated_at, price AS old_price
    FROM watches JOIN conform_deals ON id = deal_id AND ingested_at <= favorited_at
    QUALIFY row_number() OVER (
        PARTITION BY user_id, deal_id ORDER BY (updated_at, ingested_at, message_id) DESC) = 1
)
SELECT user_id, deal_id, favorited_at, old_price, price AS new_price, ingested_at AS dropped_at
FROM based JOIN conform_deals ON id = deal_id
WHERE ingested_at > favorited_at AND ingested_at <= favorited_at + INTERVAL 24 HOUR
  AND updated_at > base_updated_at AND price > 0 AND price < old_price
QUALIFY row_number() OVER (PARTITION BY user_id, deal_id ORDER BY ingested_at, message_id) = 1
