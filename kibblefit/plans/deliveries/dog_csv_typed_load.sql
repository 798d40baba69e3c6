-- The register's well-formed data lines, with owner and year of birth as numbers.
WITH lines AS (
    SELECT file_name,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM dog_csv_lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
),
cleared AS (
    SELECT file_name, [if(cell IN ('NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, cell) FOR cell IN cells] AS cells
    FROM lines
)
SELECT file_name,
       cells[1]::BIGINT AS halter_id, cells[2] AS alter_halter, cells[3] AS rasse1, cells[4] AS rasse1_mischling,
       cells[5] AS rasse2, cells[6] AS rasse2_mischling, cells[7]::INTEGER AS geburtsjahr_hund, cells[8] AS geschlecht_hund,
       cells[9] AS hundefarbe, cells[10] AS bemerkung
FROM cleared
WHERE len(cells) = 10
  AND coalesce(regexp_full_match(cells[1], '[0-9]{1,18}'), true)
  AND coalesce(regexp_full_match(cells[7], '[0-9]{1,9}'), true)
