SELECT slug, parent_slug, label, count(id) AS deals
FROM categories LEFT JOIN current_deals ON sub_category = slug
WHERE parent_slug IS NOT NULL
GROUP BY ALL
