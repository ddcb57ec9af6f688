WITH strata AS (
    SELECT town, flat_type, count(*) AS weight, avg(price) AS base
    FROM priced_sales WHERE year = 2017 GROUP BY ALL
),
quarters AS (
    SELECT town, flat_type, date_trunc('quarter', date)::DATE AS quarter_start,
           count(*) AS sold, avg(price) AS mean
    FROM priced_sales GROUP BY ALL
)
SELECT quarter_start, count(*) AS strata, sum(sold)::BIGINT AS sales,
       100 * sum(weight * mean) / sum(weight * base) AS price_index
FROM quarters JOIN strata USING (town, flat_type)
GROUP BY ALL
