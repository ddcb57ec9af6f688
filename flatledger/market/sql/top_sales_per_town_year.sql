SELECT year, town, rank() OVER (PARTITION BY year, town ORDER BY price DESC) AS rank, date,
       street_name, block, flat_type, storey_range, area AS floor_area_sqm, price AS resale_price
FROM priced_sales
QUALIFY rank <= 5
