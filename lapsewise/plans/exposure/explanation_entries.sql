WITH pieces AS (
    SELECT msno, cutoff_date, unnest(parts) AS piece, generate_subscripts(parts, 1)::INT AS entry_no
    FROM (SELECT *, string_split(top_contributing_features, ', ') AS parts FROM model_predictions)
), parsed AS (
    SELECT *, regexp_extract(piece, '(?s)^(.*):([+-]?[0-9]+(?:\.[0-9]+)?)$', ['name', 'number']) AS entry FROM pieces
)
SELECT msno, cutoff_date, entry_no, entry.name AS input_name, entry.number::DOUBLE AS contribution
FROM parsed
WHERE entry.number <> ''
