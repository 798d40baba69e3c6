-- Per maker, the logged model with the lowest RMSE.
WITH errors AS (
    SELECT mfr, model_name, sqrt(avg((prediction - rating) ** 2)) AS rmse, count(*) AS n_used
    FROM (SELECT DISTINCT ON (estimate_id) * FROM rating_estimates) JOIN cereals USING (cereal_id)
    WHERE model_name IS NOT NULL AND isfinite(prediction) AND isfinite(rating)
    GROUP BY mfr, model_name
),
contenders AS (
    SELECT *, count(*) OVER (PARTITION BY mfr) AS n_models
    FROM errors
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY mfr) * (1 + 1e-9)
)
SELECT * FROM contenders QUALIFY row_number() OVER (PARTITION BY mfr ORDER BY model_name) = 1
