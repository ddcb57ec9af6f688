SELECT flat_type, region, town,
       count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM located_sales
GROUP BY ALL
