SELECT CASE grouping(region, town) WHEN 0 THEN 'town' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, town, count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM located_sales
GROUP BY ROLLUP (region, town)
HAVING count(*) > 0
