-- Every dog with the sizes of its owner, breed, and owner-and-breed groups.
SELECT entry_id, halter_id, rasse1,
       count(*) OVER (PARTITION BY halter_id) AS n_same_owner,
       count(*) OVER (PARTITION BY rasse1) AS n_same_breed,
       count(*) OVER (PARTITION BY halter_id, rasse1) AS n_same_both
FROM dog_register
