SELECT unique_id AS transaction_id, date, town_id, storey_id, block, street_name, flat_type,
       area AS floor_area_sqm, flat_model, lease_start AS lease_commence_date, remaining_lease,
       lease_value_category, price AS resale_price,
       -- By way of a decimal, since a double can lie just below the half cent that it stands for.
       coalesce(round(try_cast(price / nullif(area, 0) AS DECIMAL(38, 9)), 2)::DOUBLE,
                price / nullif(area, 0)) AS price_per_sqm,
       price_tier
FROM numbered
JOIN calendar USING (date) LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
WHERE feed = 'today'
