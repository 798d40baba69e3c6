-- The five commonest pure breeds of each age class.
WITH dogs AS (
    SELECT alter_halter, count(*) OVER (PARTITION BY alter_halter) AS n_dogs,
           CASE WHEN rasse1 IS NOT NULL AND rasse1_mischling IS NULL AND rasse2 IS NULL THEN rasse1
                WHEN rasse2 IS NOT NULL AND rasse2_mischling IS NULL AND rasse1 IS NULL THEN rasse2 END AS pure_breed
    FROM dog_register
    WHERE alter_halter IS NOT NULL
)
SELECT alter_halter, row_number() OVER (PARTITION BY alter_halter ORDER BY count(*) DESC, pure_breed)::INTEGER AS place,
       pure_breed AS breed, count(*) AS n_purebred, 100 * count(*) / n_dogs AS purebred_pct
FROM dogs
WHERE pure_breed IS NOT NULL
GROUP BY alter_halter, n_dogs, pure_breed
QUALIFY place <= 5
