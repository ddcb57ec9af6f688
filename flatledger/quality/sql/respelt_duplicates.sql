SELECT month, town, flat_type, block, street_name, storey_range, area AS floor_area_sqm,
       flat_model, lease_start AS lease_commence_date, remaining_lease, price AS resale_price,
       count(DISTINCT [p.floor_area_sqm, p.lease_commence_date, p.resale_price]) AS spellings
FROM published p
WHERE feed != 'downloads' AND area IS NOT NULL AND lease_start IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
HAVING spellings > 1
