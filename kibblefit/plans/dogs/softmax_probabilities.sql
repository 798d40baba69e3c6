-- Softmax and first highest place of every usable score array.
WITH usable AS (
    SELECT DISTINCT ON (score_id) score_id,
           if(len(scores) > 0 AND len([s FOR s IN scores IF isfinite(s)]) = len(scores), scores, NULL) AS scores
    FROM age_scores
),
shifted AS (
    SELECT *, [exp(s - list_max(scores)) FOR s IN scores] AS powers FROM usable
)
SELECT score_id, [p / list_sum(powers) FOR p IN powers] AS probabilities,
       list_position(scores, list_max(scores)) - 1 AS predicted_code
FROM shifted
