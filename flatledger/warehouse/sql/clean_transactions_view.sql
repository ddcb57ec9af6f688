SELECT unique_id, row_md5sum, row_counter, month, date, town, flat_type, block, street_name,
       storey_range, low AS storey_range_min, high AS storey_range_max, area AS floor_area_sqm,
       flat_model, lease_start AS lease_commence_date, remaining_lease,
       years_left AS remaining_lease_years, months_left AS remaining_lease_months,
       price AS resale_price
FROM numbered WHERE feed = 'today'
