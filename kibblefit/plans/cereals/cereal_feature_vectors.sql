-- The twelve features of every complete cereal as one list.
SELECT cereal_id, [calories, protein, fat, sodium, fiber, carbo, sugars, potass, vitamins, shelf, weight, cups] AS features,
       rating
FROM cereals
WHERE isfinite(rating) AND len([x FOR x IN features IF isfinite(x)]) = 12
