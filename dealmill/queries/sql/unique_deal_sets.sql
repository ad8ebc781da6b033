SELECT sub_category, price, discount_percentage,
       list_sort(list(DISTINCT id)) AS unique_deals, count(DISTINCT id) AS deal_count
FROM union_category_datasets
GROUP BY ALL
