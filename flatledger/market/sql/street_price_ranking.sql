SELECT year, town, flat_type, street_name, count(*) AS sales,
       median(price::DOUBLE) AS median_price,
       rank() OVER (PARTITION BY year, town, flat_type ORDER BY median(price * 2)) AS rank,
       count(*) OVER (PARTITION BY year, town, flat_type) AS streets,
       median_price / any_value(town_median) AS town_factor
FROM (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY year, town, flat_type) AS town_median
    FROM priced_sales
    WHERE town IS NOT NULL AND street_name IS NOT NULL AND flat_type IS NOT NULL
)
GROUP BY year, town, flat_type, street_name
