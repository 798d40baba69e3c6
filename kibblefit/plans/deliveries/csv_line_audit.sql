-- Per file, its data lines and its blank, short and long lines.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line
    FROM (SELECT 'dogs' AS file_set, 10 AS width, * FROM dog_csv_lines
          UNION ALL SELECT 'cereals', 16, * FROM cereal_csv_lines)
),
shapes AS (
    SELECT file_set, file_name, line_no <> 1 AS in_body, regexp_full_match(line, ' *') AS blank,
           len(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)) - width AS surplus
    FROM lines
)
SELECT file_set, file_name,
       count(*) FILTER (in_body AND NOT blank) AS n_data,
       count(*) FILTER (in_body AND blank) AS n_blank,
       count(*) FILTER (in_body AND NOT blank AND surplus < 0) AS n_short,
       count(*) FILTER (in_body AND NOT blank AND surplus > 0) AS n_long
FROM shapes
GROUP BY file_set, file_name
