SELECT concat_ws(',',
                 CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(flat_type) = 0 THEN 'flat_type' END,
                 CASE WHEN grouping(lease_value_category) = 0 THEN 'lease_value_category' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(town) = 0 THEN 'town' END) AS grouped_by,
       year, flat_type, lease_value_category, region, town,
       count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM located_sales
GROUP BY CUBE (year, flat_type, lease_value_category), ROLLUP (region, town)
HAVING count(*) > 0
