WITH targets AS (
    SELECT slug, (row_number() OVER (ORDER BY slug) - 1) % 4 AS partition_key
    FROM categories WHERE parent_slug IS NOT NULL
), planned AS (
    SELECT response_id, url, fetched_at, slug, partition_key,
           unnest(generate_series(1, reported_total // 100 + 10))::INT AS page_no
    FROM parsed_pages
    JOIN targets ON slug = split_part(string_split(url, ';category_slug=')[2], ';', 1)
    WHERE NOT contains(url, ';page=') AND contains(url, ';category_slug=') AND reported_total > 0
)
SELECT response_id, ((page_no + 9) // 10)::INT AS chunk_no, slug, partition_key::INT AS partition_key,
       list(page_no ORDER BY page_no) AS pages,
       strftime(any_value(fetched_at), '%Y-%m-%dT%H:%M:%S') || ' => ' || any_value(url)
           || ' => [' || string_agg(page_no::VARCHAR, ', ' ORDER BY page_no) || ']' AS payload
FROM planned
GROUP BY 1, 2, 3, 4
