SELECT 'deals_by_price' AS table_name, * EXCLUDE (position) FROM deals_by_price
UNION ALL BY NAME
SELECT 'deals_by_discount' AS table_name, * EXCLUDE (position) FROM deals_by_discount
UNION ALL BY NAME
SELECT 'provider_by_category' AS table_name, * EXCLUDE (position) FROM provider_by_category
