-- The register's data lines, every cell as text.
WITH lines AS (
    SELECT line_id, file_name,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM dog_csv_lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
)
SELECT line_id, file_name,
       cells[1] AS halter_id, cells[2] AS alter_halter, cells[3] AS rasse1, cells[4] AS rasse1_mischling,
       cells[5] AS rasse2, cells[6] AS rasse2_mischling, cells[7] AS geburtsjahr_hund, cells[8] AS geschlecht_hund,
       cells[9] AS hundefarbe, cells[10] AS bemerkung
FROM lines
