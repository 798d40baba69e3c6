-- Eight-figure summary of the finite values of every numeric column.
WITH names AS (
    SELECT unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups', 'rating']) AS column_name
),
cells AS (
    SELECT unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups', 'rating']) AS column_name,
           unnest([calories, protein, fat, sodium, fiber, carbo, sugars,
                   potass, vitamins, shelf, weight, cups, rating]) AS x
    FROM cereals
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS minimum,
       quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, max(x) AS maximum
FROM names LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (column_name)
GROUP BY column_name
