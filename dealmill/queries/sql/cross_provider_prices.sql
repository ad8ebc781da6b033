WITH listings AS (
    SELECT id, merchant_id, lower(trim(title, ' ')) AS offer_title, provider_name, price,
           price / (1 - discount_percentage) AS list_price
    FROM current_deals
    WHERE merchant_id <> 9999999999999 AND price > 0 AND provider_name <> '' AND offer_title <> ''
      AND discount_percentage >= 0 AND discount_percentage < 1
)
SELECT *, min(price) OVER offer AS best_price, list_price / min(list_price) OVER offer AS markup
FROM listings
WINDOW offer AS (PARTITION BY merchant_id, offer_title)
QUALIFY count(DISTINCT provider_name) OVER offer > 1
