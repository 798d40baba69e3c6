-- Purebred shares of the two reported breeds per number of dogs kept.
WITH dogs AS (
    SELECT count(*) OVER (PARTITION BY halter_id) AS anzahl,
           CASE WHEN rasse1 IS NOT NULL AND rasse1_mischling IS NULL AND rasse2 IS NULL THEN rasse1
                WHEN rasse2 IS NOT NULL AND rasse2_mischling IS NULL AND rasse1 IS NULL THEN rasse2 END AS pure_breed
    FROM dog_register
    WHERE halter_id IS NOT NULL
)
SELECT anzahl, count(*) AS n_dogs,
       count(*) FILTER (pure_breed = 'Labrador Retriever') AS n_labrador, 100 * n_labrador / n_dogs AS labrador_pct,
       count(*) FILTER (pure_breed = 'Chihuahua') AS n_chihuahua, 100 * n_chihuahua / n_dogs AS chihuahua_pct
FROM dogs
GROUP BY anzahl
