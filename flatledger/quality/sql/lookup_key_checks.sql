WITH listed AS (
    SELECT 'town' AS lookup, town AS join_key, count(*) AS lookup_rows,
           (SELECT count(*) FROM today WHERE town = t.town) AS matching_rows
    FROM towns t GROUP BY town
    UNION ALL
    SELECT 'storey', low::VARCHAR, count(*), (SELECT count(*) FROM today WHERE low = s.low)
    FROM storeys s GROUP BY low
)
SELECT *, matching_rows * (lookup_rows - 1) AS extra_rows,
       CASE WHEN lookup_rows > 1 THEN 'repeated' WHEN matching_rows = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM listed
WHERE join_key IS NOT NULL
