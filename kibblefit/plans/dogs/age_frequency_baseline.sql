-- Per combination of inputs, the commonest age class and the entropy of the classes.
WITH classes AS (
    SELECT rasse1, geschlecht_hund, rasse2, alter_halter, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY rasse1, geschlecht_hund, rasse2) AS share
    FROM dog_register
    WHERE alter_halter IS NOT NULL
    GROUP BY rasse1, geschlecht_hund, rasse2, alter_halter
)
SELECT rasse1, geschlecht_hund, rasse2, sum(n)::BIGINT AS n_dogs,
       first(alter_halter ORDER BY n DESC, alter_halter) AS top_class, max(n) AS n_top,
       sum(share * ln(1 / share)) AS least_loss
FROM classes
GROUP BY rasse1, geschlecht_hund, rasse2
