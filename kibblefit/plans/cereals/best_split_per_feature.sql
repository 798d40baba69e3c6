-- Per feature, the midpoint with the highest reduction of the rating's variance.
WITH complete AS (
    SELECT *
    FROM cereals
    WHERE len([x FOR x IN [calories, protein, fat, sodium, fiber, carbo, sugars, potass, vitamins, shelf, weight, cups,
                           rating] IF isfinite(x)]) = 13
),
cells AS (
    SELECT rating,
           unnest(['calories', 'protein', 'fat', 'sodium', 'fiber', 'carbo', 'sugars',
                   'potass', 'vitamins', 'shelf', 'weight', 'cups']) AS column_name,
           unnest([calories, protein, fat, sodium, fiber, carbo, sugars,
                   potass, vitamins, shelf, weight, cups]) AS x
    FROM complete
),
sides AS (
    SELECT column_name AS feature, (x + min(x) OVER above) / 2 AS threshold,
           count(*) OVER up_to AS n_left, avg(rating) OVER up_to AS mean_left, var_pop(rating) OVER up_to AS var_left,
           count(*) OVER above AS n_right, avg(rating) OVER above AS mean_right, var_pop(rating) OVER above AS var_right,
           var_pop(rating) OVER (PARTITION BY column_name) AS var_all
    FROM cells
    WINDOW up_to AS (PARTITION BY column_name ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           above AS (PARTITION BY column_name ORDER BY x RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT feature, threshold, var_all - (n_left * var_left + n_right * var_right) / (n_left + n_right) AS gain,
       n_left, n_right, mean_left, mean_right
FROM sides
WHERE n_right > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(gain, 10) DESC, threshold) = 1
