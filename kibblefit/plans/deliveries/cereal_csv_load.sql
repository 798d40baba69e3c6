-- The cereal data lines, typed; a cell that is not a number of its column's type is null.
WITH lines AS (
    SELECT file_name,
           [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM cereal_csv_lines)
    WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
),
numbers AS (
    SELECT *,
           [if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS INTEGER), NULL) FOR cell IN cells] AS ints,
           [if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'), cell::DOUBLE, NULL)
            FOR cell IN cells] AS doubles
    FROM lines
)
SELECT file_name, cells[1] AS cereal_name, cells[2] AS mfr, cells[3] AS cereal_type,
       ints[4] AS calories, ints[5] AS protein, ints[6] AS fat, ints[7] AS sodium, doubles[8] AS fiber,
       doubles[9] AS carbo, ints[10] AS sugars, ints[11] AS potass, ints[12] AS vitamins, ints[13] AS shelf,
       doubles[14] AS weight, doubles[15] AS cups, doubles[16] AS rating
FROM numbers
