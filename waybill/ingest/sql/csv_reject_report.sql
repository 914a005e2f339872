WITH split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
              FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM shipping_csv
), accepted AS (
    SELECT file_name FROM shipping_csv WHERE line_no = 1 AND line_text =
        'package_id,origin_city,destination_city,region,status,weight_kg,shipping_cost'
), checked AS (
    SELECT *, CASE
        WHEN file_name NOT IN (SELECT file_name FROM accepted) THEN 'bad_header'
        WHEN line_no = 1 THEN 'header'
        WHEN len(fields) IS DISTINCT FROM 7 THEN 'bad_shape'
        WHEN fields[1] = '' THEN 'missing_id'
        WHEN NOT regexp_full_match(fields[6], '(-?[0-9]+(\.[0-9]+)?)?')
          OR NOT regexp_full_match(fields[7], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_number'
        ELSE 'loaded' END AS outcome
    FROM split
)
SELECT file_name, line_no, outcome AS reason, line_text
FROM checked WHERE outcome NOT IN ('header', 'loaded')
