-- RMSE of the logged estimates per day and model.
SELECT estimated_at::DATE AS estimated_on, model_name, count(*) AS n_used, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM (SELECT DISTINCT ON (estimate_id) * FROM rating_estimates) JOIN cereals USING (cereal_id)
WHERE estimated_at IS NOT NULL AND isfinite(prediction) AND isfinite(rating)
GROUP BY estimated_on, model_name
