SELECT *,
       CASE WHEN lag(year) OVER by_year = year - 1
            THEN median_price / lag(median_price) OVER by_year END AS growth_factor,
       median_price / first_value(median_price) OVER by_year AS since_first_factor
FROM (
    SELECT town, flat_type, year, count(*) AS sales, median(price::DOUBLE) AS median_price
    FROM priced_sales GROUP BY ALL
)
WINDOW by_year AS (PARTITION BY town, flat_type ORDER BY year)
