WITH scopes AS (
    SELECT enquiry_id, flat_type, first_recent, last_recent, unnest([1, 2, 3]) AS width,
           unnest([md5(town) || street_name, town, '']) AS place
    FROM enquiries
),
offers AS (
    SELECT flat_type, date, price, unnest([1, 2, 3]) AS width,
           unnest([md5(town) || street_name, town, '']) AS place
    FROM priced_sales
),
guides AS (
    SELECT flat_type, width, place, last_recent, count(*) AS sold,
           quantile_cont(price::DOUBLE, [0.25, 0.5, 0.75]) AS quartiles
    FROM (SELECT DISTINCT * EXCLUDE (enquiry_id) FROM scopes)
    JOIN offers USING (flat_type, width, place)
    WHERE date BETWEEN first_recent AND last_recent
    GROUP BY ALL
    HAVING sold >= 5
)
SELECT enquiry_id,
       CASE WHEN sold IS NULL THEN 'none' ELSE ['street', 'town', 'market'][width] END AS level,
       coalesce(sold, 0) AS sales,
       quartiles[1] AS q1, quartiles[2] AS median_price, quartiles[3] AS q3
FROM scopes LEFT JOIN guides USING (flat_type, width, place, last_recent)
QUALIFY row_number() OVER (PARTITION BY enquiry_id ORDER BY sold IS NULL, width) = 1
