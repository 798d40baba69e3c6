-- Every numeric column's finite values among the listed cereals against those among the new recipes.
WITH recipes AS (
    SELECT *, false AS is_new FROM cereals
    UNION ALL BY NAME
    SELECT DISTINCT ON (submission_id) *, true AS is_new FROM cereal_submissions
),
cells AS (
    SELECT is_new,
           unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups', 'rating']) AS column_name,
           unnest([calories, protein, fat, sodium, fiber, carbo, sugars,
                   potass, vitamins, shelf, weight, cups, rating]) AS x
    FROM recipes
),
shares AS (
    SELECT *,
           sum((NOT is_new)::INTEGER) OVER up_to_x / nullif(sum((NOT is_new)::INTEGER) OVER whole, 0) AS old_share,
           sum(is_new::INTEGER) OVER up_to_x / nullif(sum(is_new::INTEGER) OVER whole, 0) AS new_share
    FROM cells
    WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY column_name), up_to_x AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
       avg(x) FILTER (NOT is_new) AS mean_old, avg(x) FILTER (is_new) AS mean_new,
       max(abs(old_share - new_share)) AS distance
FROM shares
GROUP BY column_name
