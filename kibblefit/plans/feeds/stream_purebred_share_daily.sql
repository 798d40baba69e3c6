-- Purebred shares of the two reported breeds per day of registration.
WITH dogs AS (
    SELECT registered_at::DATE AS registered_on,
           CASE WHEN rasse1 IS NOT NULL AND rasse1_mischling IS NULL AND rasse2 IS NULL THEN rasse1
                WHEN rasse2 IS NOT NULL AND rasse2_mischling IS NULL AND rasse1 IS NULL THEN rasse2 END AS pure_breed
    FROM (SELECT DISTINCT ON (arrival_id) * FROM dog_arrivals)
    WHERE registered_at IS NOT NULL
)
SELECT registered_on, count(*) AS n_dogs,
       count(*) FILTER (pure_breed = 'Labrador Retriever') AS n_labrador, 100 * n_labrador / n_dogs AS labrador_pct,
       count(*) FILTER (pure_breed = 'Chihuahua') AS n_chihuahua, 100 * n_chihuahua / n_dogs AS chihuahua_pct
FROM dogs
GROUP BY registered_on
