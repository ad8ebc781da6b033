SELECT 'history' AS zone, ingested_at::DATE AS ingest_date, raw_line FROM archive_lines
UNION ALL
SELECT 'cached', ingested_at::DATE, raw_line FROM archive_lines
WHERE ingested_at::DATE = (SELECT max(ingested_at)::DATE FROM archive_lines)
