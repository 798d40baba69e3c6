-- Owned dogs with their owner's number of rows.
SELECT halter_id, entry_id, alter_halter, rasse1, rasse1_mischling, rasse2, rasse2_mischling, geburtsjahr_hund AS gj,
       geschlecht_hund, hundefarbe, bemerkung, count(*) OVER (PARTITION BY halter_id) AS anzahl
FROM dog_register
WHERE halter_id IS NOT NULL
