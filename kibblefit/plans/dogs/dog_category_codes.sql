-- The sorted codes of every labelled dog.
SELECT entry_id,
       (dense_rank() OVER (ORDER BY rasse1 NULLS LAST) - 1)::INTEGER AS rasse1_code,
       (dense_rank() OVER (ORDER BY geschlecht_hund NULLS LAST) - 1)::INTEGER AS geschlecht_hund_code,
       (dense_rank() OVER (ORDER BY rasse2 NULLS LAST) - 1)::INTEGER AS rasse2_code,
       (dense_rank() OVER (ORDER BY alter_halter NULLS LAST) - 1)::INTEGER AS alter_halter_code
FROM dog_register
WHERE alter_halter IS NOT NULL
