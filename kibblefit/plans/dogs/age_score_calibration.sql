-- Confidence against accuracy of every logged network, by tenths of confidence.
WITH sorted AS (
    SELECT list(DISTINCT alter_halter ORDER BY alter_halter) AS classes FROM dog_register WHERE alter_halter IS NOT NULL
),
logged AS (
    SELECT *, classes[list_position(scores, list_max(scores))] AS predicted_class,
           [exp(s - list_max(scores)) FOR s IN scores] AS powers
    FROM (SELECT DISTINCT ON (score_id) *, (SELECT classes FROM sorted) AS classes FROM age_scores)
    JOIN dog_register USING (entry_id)
    WHERE alter_halter IS NOT NULL AND len(scores) = len(classes) AND len([s FOR s IN scores IF isfinite(s)]) = len(classes)
)
SELECT model_name, least(floor(10 * (1 / list_sum(powers))), 9)::INTEGER AS band, count(*) AS n_used,
       avg(1 / list_sum(powers)) AS confidence, avg((predicted_class = alter_halter)::INTEGER) AS accuracy
FROM logged
GROUP BY model_name, band
