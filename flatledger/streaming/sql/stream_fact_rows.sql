SELECT date, town_id, storey_id, flat_type, area AS floor_area_sqm, price AS resale_price,
       lease_value_category, price_tier
FROM sales LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
