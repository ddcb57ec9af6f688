SELECT date, year, monthname(date) AS month_name, region, town, block, street_name, flat_type,
       storey_range, area AS floor_area_sqm, price AS resale_price
FROM located_sales
WHERE year IN (2023, 2024) AND flat_type IN ('3 ROOM', '4 ROOM')
