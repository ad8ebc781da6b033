SELECT id, category, coalesce(label, category) AS label
FROM current_deals LEFT JOIN categories ON slug = category
