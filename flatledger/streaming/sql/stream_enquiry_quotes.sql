SELECT enquiry_id, count(unit_price) AS sales, avg(unit_price) AS avg_unit_price,
       CASE WHEN isfinite(e.floor_area_sqm) AND e.floor_area_sqm > 0
            THEN avg_unit_price * e.floor_area_sqm END AS quote
FROM enquiries e
LEFT JOIN unit_priced_sales s
    ON e.town = s.town AND e.flat_type = s.flat_type AND date BETWEEN first_recent AND last_recent
GROUP BY enquiry_id, e.floor_area_sqm
