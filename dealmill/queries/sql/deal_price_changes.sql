WITH islands AS (
    SELECT id, updated_at, price, discount_percentage,
           row_number() OVER (PARTITION BY id ORDER BY updated_at)
           - row_number() OVER (PARTITION BY id, price, discount_percentage ORDER BY updated_at) AS island
    FROM deal_versions WHERE price > 0
), periods AS (
    SELECT id, price, discount_percentage, min(updated_at) AS valid_from, count(*) AS versions
    FROM islands GROUP BY id, price, discount_percentage, island
)
SELECT id, valid_from, lead(valid_from) OVER deal AS valid_to, price, discount_percentage,
       lag(price) OVER deal AS previous_price, versions
FROM periods
WINDOW deal AS (PARTITION BY id ORDER BY valid_from)
