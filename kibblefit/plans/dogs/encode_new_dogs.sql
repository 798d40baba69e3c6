-- The register's codes for every arrival's inputs.
WITH codes AS (
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INTEGER AS code,
           category, count(*) AS n_dogs
    FROM (SELECT unnest(['rasse1', 'geschlecht_hund', 'rasse2', 'alter_halter']) AS column_name,
                 unnest([rasse1, geschlecht_hund, rasse2, alter_halter]) AS category
          FROM dog_register
          WHERE alter_halter IS NOT NULL)
    GROUP BY column_name, category
)
SELECT arrival_id, first_breed.code AS rasse1_code, sex.code AS geschlecht_hund_code, second_breed.code AS rasse2_code,
       (first_breed.code IS NULL)::INTEGER + (sex.code IS NULL)::INTEGER + (second_breed.code IS NULL)::INTEGER AS n_unseen
FROM (SELECT DISTINCT ON (arrival_id) * FROM dog_arrivals)
LEFT JOIN codes AS first_breed ON first_breed.column_name = 'rasse1' AND first_breed.category IS NOT DISTINCT FROM rasse1
LEFT JOIN codes AS sex ON sex.column_name = 'geschlecht_hund' AND sex.category IS NOT DISTINCT FROM geschlecht_hund
LEFT JOIN codes AS second_breed ON second_breed.column_name = 'rasse2' AND second_breed.category IS NOT DISTINCT FROM rasse2
