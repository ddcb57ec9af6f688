WITH offers AS (
    FROM (
        SELECT year, town, flat_type, price AS resale_price, area AS floor_area_sqm,
               try_cast(years_left::HUGEINT * 12 + months_left AS BIGINT) AS lease_months,
               count(*) AS sales
        FROM unit_priced_sales GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
)
FROM offers a
WHERE NOT EXISTS (
    FROM offers b
    WHERE a.year = b.year AND a.town = b.town AND a.flat_type = b.flat_type
      AND b.resale_price <= a.resale_price
      AND b.floor_area_sqm >= a.floor_area_sqm
      AND b.lease_months >= a.lease_months
      AND (b.resale_price < a.resale_price OR b.floor_area_sqm > a.floor_area_sqm
           OR b.lease_months > a.lease_months)
)
