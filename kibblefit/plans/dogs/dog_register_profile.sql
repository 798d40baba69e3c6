-- Rows, nulls and different values of every register column.
WITH profile (column_no, column_name, column_type, n_rows, n_filled, n_distinct) AS (
    SELECT 1, 'entry_id', 'bigint', count(*), count(entry_id), count(DISTINCT entry_id)
    FROM dog_register
    UNION ALL
    SELECT 2, 'halter_id', 'bigint', count(*), count(halter_id), count(DISTINCT halter_id)
    FROM dog_register
    UNION ALL
    SELECT 3, 'alter_halter', 'string', count(*), count(alter_halter), count(DISTINCT alter_halter)
    FROM dog_register
    UNION ALL
    SELECT 4, 'rasse1', 'string', count(*), count(rasse1), count(DISTINCT rasse1)
    FROM dog_register
    UNION ALL
    SELECT 5, 'rasse1_mischling', 'string', count(*), count(rasse1_mischling), count(DISTINCT rasse1_mischling)
    FROM dog_register
    UNION ALL
    SELECT 6, 'rasse2', 'string', count(*), count(rasse2), count(DISTINCT rasse2)
    FROM dog_register
    UNION ALL
    SELECT 7, 'rasse2_mischling', 'string', count(*), count(rasse2_mischling), count(DISTINCT rasse2_mischling)
    FROM dog_register
    UNION ALL
    SELECT 8, 'geburtsjahr_hund', 'string', count(*), count(geburtsjahr_hund), count(DISTINCT geburtsjahr_hund)
    FROM dog_register
    UNION ALL
    SELECT 9, 'geschlecht_hund', 'string', count(*), count(geschlecht_hund), count(DISTINCT geschlecht_hund)
    FROM dog_register
    UNION ALL
    SELECT 10, 'hundefarbe', 'string', count(*), count(hundefarbe), count(DISTINCT hundefarbe)
    FROM dog_register
    UNION ALL
    SELECT 11, 'bemerkung', 'string', count(*), count(bemerkung), count(DISTINCT bemerkung)
    FROM dog_register
)
SELECT column_no, column_name, column_type, n_rows, n_rows - n_filled AS n_null, n_distinct
FROM profile
