-- Owners with at least a thousandth of all owned dogs.
SELECT halter_id, count(*) AS anzahl, (sum(count(*)) OVER ())::BIGINT AS n_owned
FROM dog_register
WHERE halter_id IS NOT NULL
GROUP BY halter_id
QUALIFY 1000 * anzahl >= n_owned
