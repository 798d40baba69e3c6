-- Sorted code lists of the network's inputs and target.
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INTEGER AS code,
       category, count(*) AS n_dogs
FROM (SELECT unnest(['rasse1', 'geschlecht_hund', 'rasse2', 'alter_halter']) AS column_name,
             unnest([rasse1, geschlecht_hund, rasse2, alter_halter]) AS category
      FROM dog_register
      WHERE alter_halter IS NOT NULL)
GROUP BY column_name, category
