-- Record counts, the mean dog count, and owned purebred dogs against all records.
WITH lines AS (
    SELECT file_name,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM dog_csv_lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
),
dogs AS (
    SELECT cells[1] AS halter_id, cells[2] AS alter_halter, cells[3] AS rasse1, cells[4] AS rasse1_mischling,
           cells[5] AS rasse2, cells[6] AS rasse2_mischling, cells[7] AS gj, cells[8] AS geschlecht_hund,
           cells[9] AS hundefarbe, cells[10] AS bemerkung
    FROM lines
),
counted AS (
    SELECT halter_id IS NOT NULL AS owned, count(*) OVER (PARTITION BY halter_id) AS anzahl,
           CASE WHEN rasse1 IS NOT NULL AND rasse1_mischling IS NULL AND rasse2 IS NULL THEN rasse1
                WHEN rasse2 IS NOT NULL AND rasse2_mischling IS NULL AND rasse1 IS NULL THEN rasse2 END AS pure_breed
    FROM dogs
)
SELECT count(*) AS n_records,
       count(*) FILTER (owned) AS n_owned,
       avg(anzahl) FILTER (owned) AS mean_anzahl,
       count(*) FILTER (owned AND pure_breed = 'Labrador Retriever') AS n_labrador,
       100 * n_labrador / nullif(n_records, 0) AS labrador_pct,
       count(*) FILTER (owned AND pure_breed = 'Chihuahua') AS n_chihuahua,
       100 * n_chihuahua / nullif(n_records, 0) AS chihuahua_pct
FROM counted
