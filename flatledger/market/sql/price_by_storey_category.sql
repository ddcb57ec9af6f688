SELECT flat_type, storey_category,
       count(*) AS sales, avg(price) AS avg_price, avg(unit_price) AS avg_unit_price
FROM unit_priced_sales LEFT JOIN storeys USING (low)
GROUP BY ALL
