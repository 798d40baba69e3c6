-- Logged predictions per network, actual class and predicted class.
WITH sorted AS (
    SELECT list(DISTINCT alter_halter ORDER BY alter_halter) AS classes FROM dog_register WHERE alter_halter IS NOT NULL
),
logged AS (
    SELECT *, classes[list_position(scores, list_max(scores))] AS predicted_class,
           list_position(classes, alter_halter) - 1 AS code, [exp(s - list_max(scores)) FOR s IN scores] AS powers
    FROM (SELECT DISTINCT ON (score_id) *, (SELECT classes FROM sorted) AS classes FROM age_scores)
    JOIN dog_register USING (entry_id)
    WHERE alter_halter IS NOT NULL AND len(scores) = len(classes) AND len([s FOR s IN scores IF isfinite(s)]) = len(classes)
)
SELECT model_name, alter_halter AS actual_class, predicted_class, count(*) AS n_used,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model_name, alter_halter) AS actual_pct
FROM logged
GROUP BY model_name, alter_halter, predicted_class
