SELECT enquiry_id,
       row_number() OVER (
           PARTITION BY enquiry_id
           ORDER BY abs(area - e.floor_area_sqm), date DESC, price, area, block NULLS FIRST,
                    storey_range NULLS FIRST) AS rank,
       date, block, storey_range, area AS floor_area_sqm, price AS resale_price
FROM enquiries e JOIN unit_priced_sales USING (town, street_name, flat_type)
WHERE isfinite(e.floor_area_sqm) AND e.floor_area_sqm > 0
  AND date BETWEEN first_recent AND last_recent
QUALIFY rank <= 5
