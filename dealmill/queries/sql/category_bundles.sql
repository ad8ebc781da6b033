WITH RECURSIVE items AS (
    SELECT DISTINCT message_id, category FROM explode_subscriptions
), total AS (
    SELECT count(DISTINCT message_id) AS all_baskets FROM items
), supported AS (
    SELECT message_id, category, count(*) OVER (PARTITION BY category) / all_baskets AS own_support
    FROM items, total
), frequent_pairs AS (
    SELECT a.category AS earlier, b.category AS later
    FROM items AS a JOIN items AS b ON a.message_id = b.message_id AND a.category < b.category, total
    GROUP BY earlier, later, all_baskets
    HAVING count(*) * 100 >= all_baskets
), subsets(message_id, bundle, by_chance) AS (
    SELECT message_id, [category], own_support FROM supported
    UNION ALL
    SELECT message_id, list_append(bundle, category), by_chance * own_support
    FROM subsets JOIN supported USING (message_id)
    JOIN frequent_pairs ON earlier = bundle[-1] AND later = category
)
SELECT bundle, len(bundle)::INT AS size, count(*) AS baskets, count(*) / all_baskets AS support,
       count(*) / all_baskets / any_value(by_chance) AS lift
FROM subsets, total
WHERE len(bundle) > 1
GROUP BY bundle, all_baskets
HAVING count(*) >= 5 AND count(*) * 100 >= all_baskets
