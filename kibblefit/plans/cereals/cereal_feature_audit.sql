-- Gaps, markers and good values of every numeric column.
WITH names AS (
    SELECT unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups', 'rating']) AS column_name
),
cells AS (
    SELECT cereal_id,
           unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups', 'rating']) AS column_name,
           unnest([calories, protein, fat, sodium, fiber, carbo, sugars,
                   potass, vitamins, shelf, weight, cups, rating]) AS x
    FROM cereals
),
judged AS (
    SELECT *, count(*) FILTER (isfinite(x)) OVER (PARTITION BY cereal_id) AS n_finite FROM cells
)
SELECT column_name,
       count(cereal_id) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(x)) AS n_not_finite,
       count(*) FILTER (x = -1) AS n_marker,
       count(*) FILTER (isfinite(x) AND x <> -1) AS n_good,
       count(*) FILTER (n_finite = 12 AND (x IS NULL OR NOT isfinite(x))) AS n_only_gap
FROM names LEFT JOIN judged USING (column_name)
GROUP BY column_name
