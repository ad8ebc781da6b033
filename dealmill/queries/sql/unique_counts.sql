SELECT dataset, rows_read, coalesce(unique_rows, 0) AS unique_rows
FROM (SELECT dataset, count(*) AS rows_read FROM narrow_deals GROUP BY ALL)
LEFT JOIN (
    SELECT dataset, count(*) AS unique_rows FROM (SELECT DISTINCT * FROM drop_incomplete_rows) GROUP BY ALL
) USING (dataset)
