SELECT date, town, flat_type, street_name, block, price AS resale_price,
       quantile_cont(price::DOUBLE, 0.25) OVER peers AS q1,
       quantile_cont(price::DOUBLE, 0.75) OVER peers AS q3,
       CASE WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN price > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM priced_sales
WINDOW peers AS (PARTITION BY year, town, flat_type)
QUALIFY side IS NOT NULL
