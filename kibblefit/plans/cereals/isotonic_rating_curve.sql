-- The isotonic fit by its closed form: the highest, over all starts, of the lowest mean of a run through the value.
WITH points AS (
    SELECT calories, count(*) AS n_rows, sum(rating) AS mass,
           sum(count(*)) OVER (ORDER BY calories) AS rows_up_to, sum(sum(rating)) OVER (ORDER BY calories) AS mass_up_to
    FROM cereals
    WHERE calories IS NOT NULL AND isfinite(rating)
    GROUP BY calories
),
runs AS (
    SELECT high.calories,
           min((high.mass_up_to - low.mass_up_to + low.mass) / (high.rows_up_to - low.rows_up_to + low.n_rows))
               OVER (PARTITION BY low.calories ORDER BY high.calories DESC) AS least_mean
    FROM points AS low JOIN points AS high ON low.calories <= high.calories
),
curve AS (
    SELECT calories, max(least_mean) AS fitted FROM runs GROUP BY calories
)
SELECT calories, n_rows, mass / n_rows AS mean_rating, fitted
FROM points JOIN curve USING (calories)
