-- RMSE and r2 of every logged model over its estimates that can be judged.
WITH judged AS (
    SELECT model_name, prediction, if(isfinite(prediction) AND isfinite(rating), rating, NULL) AS rating
    FROM (SELECT DISTINCT ON (estimate_id) * FROM rating_estimates) LEFT JOIN cereals USING (cereal_id)
)
SELECT model_name, count(rating) AS n_used, count(*) - count(rating) AS n_skipped,
       sqrt(avg((prediction - rating) ** 2)) AS rmse,
       1 - avg((prediction - rating) ** 2) / if(min(rating) < max(rating), var_pop(rating), NULL) AS r2
FROM judged
GROUP BY model_name
