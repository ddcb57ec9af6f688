SELECT year, flat_type, region, t.town,
       count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM main_of_downloads m
JOIN calendar USING (date) LEFT JOIN towns t ON m.town = t.town LEFT JOIN storeys USING (low)
GROUP BY ALL
