-- The twenty earliest entries.
SELECT * FROM dog_register ORDER BY entry_id LIMIT 20
