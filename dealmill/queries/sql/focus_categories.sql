SELECT * FROM list_subcategories
WHERE parent_slug IN ('product', 'dining-nightlife', 'activities-events')
