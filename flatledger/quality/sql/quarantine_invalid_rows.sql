FROM (
    SELECT month, s.town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
           lease_commence_date, remaining_lease, resale_price,
           list_filter([
               CASE WHEN date IS NULL THEN 'bad_month' END,
               CASE WHEN date NOT BETWEEN '2017-01-01' AND '2025-06-30' THEN 'outside_calendar' END,
               CASE WHEN t.town IS NULL THEN 'unknown_town' END,
               CASE WHEN b.low IS NULL THEN 'unknown_storey' END,
               CASE WHEN area IS NULL OR area <= 0 THEN 'bad_area' END,
               CASE WHEN lease_start IS NULL THEN 'bad_lease_start' END,
               CASE WHEN years_left IS NULL THEN 'bad_lease' END,
               CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM today s
    LEFT JOIN (SELECT DISTINCT town FROM towns) t ON s.town = t.town
    LEFT JOIN (SELECT DISTINCT low FROM storeys) b ON s.low = b.low
)
WHERE len(reasons) > 0
