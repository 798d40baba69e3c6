-- Arrivals per owner, each counted once.
SELECT halter_id, count(*) AS anzahl, max(registered_at) AS last_registered_at
FROM (SELECT DISTINCT ON (arrival_id) * FROM dog_arrivals)
GROUP BY halter_id
