SELECT year, flat_type,
       count(*) FILTER (is_mature_estate) AS mature_sales,
       count(*) FILTER (NOT is_mature_estate) AS other_sales,
       avg(unit_price) FILTER (is_mature_estate) AS mature_unit_price,
       avg(unit_price) FILTER (NOT is_mature_estate) AS other_unit_price,
       mature_unit_price / other_unit_price AS premium_factor
FROM unit_priced_sales JOIN towns USING (town)
WHERE is_mature_estate IS NOT NULL
GROUP BY year, flat_type
