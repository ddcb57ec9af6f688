WITH unmatched AS (
    SELECT town, count(*) AS row_count
    FROM resale_snapshot ANTI JOIN towns USING (town)
    WHERE town IS NOT NULL
    GROUP BY ALL
),
-- DuckDB counts edits in bytes, so each character of a pair is first replaced by a single byte.
compared AS (
    SELECT u.town, t.town AS suggested_town,
           trim(upper(u.town), ' ') AS one, trim(upper(t.town), ' ') AS other,
           array_to_string(list_distinct(string_split(one || other, '')), '') AS characters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
           levenshtein(translate(one, characters, bytes), translate(other, characters, bytes))
               AS distance
    FROM unmatched u JOIN towns t ON abs(length(trim(u.town, ' ')) - length(trim(t.town, ' '))) <= 2
)
SELECT town, row_count, suggested_town, distance
FROM unmatched LEFT JOIN (FROM compared WHERE distance <= 2) USING (town)
QUALIFY row_number() OVER (PARTITION BY town ORDER BY distance, suggested_town) = 1
