SELECT parent,
       coalesce((SELECT list(slug ORDER BY slug) FROM categories WHERE parent_slug = parent), [])
           AS children,
       parent IN ('product', 'dining-nightlife', 'activities-events') AS in_focus
FROM (
    SELECT slug AS parent FROM categories WHERE parent_slug IS NULL
    UNION
    SELECT parent_slug FROM categories WHERE parent_slug IS NOT NULL
)
