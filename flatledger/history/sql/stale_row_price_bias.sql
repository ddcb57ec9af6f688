SELECT year, flat_type,
       count(*) FILTER (is_main) AS main_sales,
       count(*) FILTER (NOT is_main) AS current_sales,
       avg(price) FILTER (is_main) AS main_avg_price,
       avg(price) FILTER (NOT is_main) AS current_avg_price,
       main_avg_price / nullif(current_avg_price, 0) AS bias_factor
FROM (
    SELECT year, flat_type, price, true AS is_main FROM main_of_snapshots JOIN calendar USING (date)
    UNION ALL
    SELECT year, flat_type, price, false FROM sales
)
GROUP BY year, flat_type
