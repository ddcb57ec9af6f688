SELECT *,
       lag(date) OVER like_flats AS previous_date,
       lag(avg_price) OVER like_flats AS previous_price,
       datediff('month', previous_date, date) AS months_between,
       pow(avg_price / previous_price, 12 / months_between) AS yearly_factor
FROM (
    SELECT town, street_name, block, flat_type, storey_range, area AS floor_area_sqm, date,
           avg(price) AS avg_price
    FROM priced_sales GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW like_flats AS (
    PARTITION BY town, street_name, block, flat_type, storey_range, floor_area_sqm ORDER BY date)
QUALIFY previous_date IS NOT NULL
