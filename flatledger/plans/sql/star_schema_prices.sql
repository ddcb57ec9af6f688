-- Each sale keeps the names of the rows that it matched, unless their id also has other names.
SELECT year,
       CASE WHEN (SELECT count(DISTINCT [o.region]) FROM towns o WHERE o.town_id = t.town_id) = 1
            THEN t.region END AS region,
       CASE WHEN (SELECT count(DISTINCT [o.town]) FROM towns o WHERE o.town_id = t.town_id) = 1
            THEN t.town END AS town,
       CASE WHEN (SELECT count(DISTINCT [o.storey_category])
                  FROM storeys o WHERE o.storey_id = s.storey_id) = 1
            THEN s.storey_category END AS storey_category,
       count(*) AS sales, count(price) AS priced_sales, avg(price) AS avg_price
FROM sales LEFT JOIN towns t ON t.town = sales.town LEFT JOIN storeys s ON s.low = sales.low
GROUP BY 1, 2, 3, 4
