-- The owned dogs of register and feed, counted from scratch.
WITH dogs AS (
    SELECT 'register' AS origin, entry_id AS origin_id, halter_id, rasse1, geburtsjahr_hund AS gj FROM dog_register
    UNION
    SELECT 'arrival', arrival_id, halter_id, rasse1, geburtsjahr_hund FROM dog_arrivals
)
SELECT *, count(*) OVER (PARTITION BY halter_id) AS anzahl FROM dogs WHERE halter_id IS NOT NULL
