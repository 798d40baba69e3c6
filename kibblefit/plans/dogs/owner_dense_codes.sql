-- Every dog with its owner's sorted code.
SELECT entry_id, halter_id, dense_rank() OVER (ORDER BY halter_id NULLS LAST) - 1 AS owner_code FROM dog_register
