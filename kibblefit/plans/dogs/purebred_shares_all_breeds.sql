-- Per breed, the rows that name it and its purebred dogs.
WITH dogs AS (
    SELECT *,
           CASE WHEN rasse1 IS NOT NULL AND rasse1_mischling IS NULL AND rasse2 IS NULL THEN rasse1
                WHEN rasse2 IS NOT NULL AND rasse2_mischling IS NULL AND rasse1 IS NULL THEN rasse2 END AS pure_breed
    FROM dog_register
),
mentions AS (
    SELECT entry_id, rasse1 AS breed, pure_breed FROM dogs
    UNION
    SELECT entry_id, rasse2, pure_breed FROM dogs
)
SELECT breed, count(*) AS n_named, count(*) FILTER (pure_breed = breed) AS n_purebred,
       100 * count(*) FILTER (pure_breed = breed) / (SELECT count(*) FROM dog_register) AS purebred_pct
FROM mentions
WHERE breed IS NOT NULL
GROUP BY breed
