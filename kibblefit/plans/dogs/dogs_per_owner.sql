-- Rows per owner; null is a group.
SELECT halter_id, count(*) AS anzahl FROM dog_register GROUP BY halter_id
