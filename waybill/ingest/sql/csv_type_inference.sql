WITH split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
              FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM shipping_csv
), headers AS (
    SELECT * FROM split WHERE line_no = 1
), named AS (
    SELECT file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS column_name
    FROM headers
), cells AS (
    SELECT file_name, generate_subscripts(d.fields, 1) AS field_no, unnest(d.fields) AS cell
    FROM split d JOIN headers h USING (file_name)
    WHERE len(d.fields) = len(h.fields) AND d.line_text <> h.line_text
)
SELECT file_name, field_no::INTEGER AS field_no, column_name, count(cell) AS filled,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (file_name, field_no)
GROUP BY file_name, field_no, column_name
