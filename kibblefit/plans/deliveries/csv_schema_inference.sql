-- Per file set and header column, the first type that holds all its cells.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line
    FROM (SELECT 'dogs' AS file_set, * FROM dog_csv_lines
          UNION ALL SELECT 'cereals', * FROM cereal_csv_lines)
),
header AS (
    SELECT DISTINCT file_set, generate_subscripts(string_split(line, ','), 1) AS column_no,
           unnest(string_split(line, ',')) AS column_name
    FROM lines
    WHERE line_no = 1
),
cells AS (
    SELECT file_set, generate_subscripts(cells, 1) AS column_no, nullif(trim(unnest(cells), '"'), '') AS cell
    FROM (SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS cells FROM lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
)
SELECT file_set, column_no::INTEGER AS column_no, column_name,
       CASE max(CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL THEN 1
                     WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 2
                     WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN 3
                     WHEN cell IS NOT NULL THEN 4 END)
           WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' WHEN 3 THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS n_filled
FROM header LEFT JOIN cells USING (file_set, column_no)
GROUP BY file_set, column_no, column_name
