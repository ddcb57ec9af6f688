SELECT flat_type, count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM sales
GROUP BY ALL
