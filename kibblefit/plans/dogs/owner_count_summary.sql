-- Summary of the owner's dog count over all owned dogs.
SELECT count(*) AS n_dogs, avg(anzahl) AS mean, stddev_samp(anzahl) AS std_dev, min(anzahl) AS minimum,
       quantile_disc(anzahl, 0.25) AS p25, quantile_disc(anzahl, 0.5) AS p50, quantile_disc(anzahl, 0.75) AS p75,
       max(anzahl) AS maximum
FROM (SELECT count(*) OVER (PARTITION BY halter_id) AS anzahl FROM dog_register WHERE halter_id IS NOT NULL)
