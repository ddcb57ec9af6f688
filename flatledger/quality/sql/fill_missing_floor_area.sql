WITH donors AS (FROM today WHERE area > 0),
by_block AS (
    SELECT DISTINCT ON (town, street_name, block, flat_type)
           town, street_name, block, flat_type, area AS of_block
    FROM donors GROUP BY town, street_name, block, flat_type, area ORDER BY count(*) DESC, area
),
by_town AS (
    SELECT DISTINCT ON (town, flat_type) town, flat_type, area AS of_town
    FROM donors GROUP BY town, flat_type, area ORDER BY count(*) DESC, area
),
by_type AS (
    SELECT DISTINCT ON (flat_type) flat_type, area AS of_type
    FROM donors GROUP BY flat_type, area ORDER BY count(*) DESC, area
)
SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price,
       coalesce(of_block, of_town, of_type) AS filled_area,
       CASE WHEN of_block > 0 THEN 'block' WHEN of_town > 0 THEN 'town'
            WHEN of_type > 0 THEN 'flat_type' ELSE 'none' END AS source
FROM today
LEFT JOIN by_block USING (town, street_name, block, flat_type)
LEFT JOIN by_town USING (town, flat_type)
LEFT JOIN by_type USING (flat_type)
WHERE area IS NULL OR area <= 0
