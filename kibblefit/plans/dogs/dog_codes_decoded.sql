-- Every combination of codes among the labelled dogs, beside the values it was made from.
SELECT (dense_rank() OVER (ORDER BY rasse1 NULLS LAST) - 1)::INTEGER AS rasse1_code,
       (dense_rank() OVER (ORDER BY geschlecht_hund NULLS LAST) - 1)::INTEGER AS geschlecht_hund_code,
       (dense_rank() OVER (ORDER BY rasse2 NULLS LAST) - 1)::INTEGER AS rasse2_code,
       (dense_rank() OVER (ORDER BY alter_halter NULLS LAST) - 1)::INTEGER AS alter_halter_code,
       count(*) AS n_dogs, rasse1, geschlecht_hund, rasse2, alter_halter
FROM dog_register
WHERE alter_halter IS NOT NULL
GROUP BY rasse1, geschlecht_hund, rasse2, alter_halter
