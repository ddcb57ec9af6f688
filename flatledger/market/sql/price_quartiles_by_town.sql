SELECT year, town, flat_type, count(*) AS sales, min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.25) AS q1,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS q3,
       max(price) AS max_price
FROM priced_sales
GROUP BY ALL
