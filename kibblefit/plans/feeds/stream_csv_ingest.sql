-- Per cereal file, its usable and other data lines and the mean usable rating.
WITH lines AS (
    SELECT file_name,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM cereal_csv_lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
),
judged AS (
    SELECT file_name, try_cast(cells[16] AS DOUBLE) AS rating,
           len([cell FOR cell IN cells[4:16]
                IF regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(cell AS DOUBLE))]) = 13 AS usable
    FROM lines
)
SELECT file_name, count(*) FILTER (usable) AS n_stored, count(*) FILTER (NOT usable) AS n_quarantined,
       avg(rating) FILTER (usable) AS mean_rating
FROM judged
GROUP BY file_name
