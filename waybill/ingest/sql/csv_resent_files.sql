WITH files AS (
    SELECT file_name, count(*) AS line_count, list((line_no, line_text) ORDER BY line_no) AS lines
    FROM shipping_csv GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY lines) AS same_as, line_count
FROM files QUALIFY file_name <> same_as
