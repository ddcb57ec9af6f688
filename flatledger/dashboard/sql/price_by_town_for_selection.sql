SELECT town, count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM located_sales
WHERE year IN (2023, 2024) AND flat_type = '4 ROOM' AND region = 'lakeside'
GROUP BY ALL
