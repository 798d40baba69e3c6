-- Owners and dogs per number of dogs kept.
SELECT anzahl, count(*) AS n_owners, anzahl * count(*) AS n_dogs,
       100 * count(*) / sum(count(*)) OVER () AS owner_pct,
       100 * anzahl * count(*) / sum(anzahl * count(*)) OVER () AS dog_pct
FROM (SELECT count(*) AS anzahl FROM dog_register WHERE halter_id IS NOT NULL GROUP BY halter_id)
GROUP BY anzahl
