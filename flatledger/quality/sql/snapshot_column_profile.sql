WITH cells AS (
    FROM archive UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease, resale_price))
)
SELECT snapshot_date, column_name,
       count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS nulls,
       count(*) FILTER (text = '') AS empties,
       count(*) FILTER (text != trim(text, ' ')) AS padded,
       count(DISTINCT text) AS distinct_values,
       max(length(text)) AS max_length,
       count(text) FILTER (CASE column_name
           WHEN 'month' THEN date IS NULL
           WHEN 'storey_range' THEN low IS NULL
           WHEN 'floor_area_sqm' THEN area IS NULL
           WHEN 'lease_commence_date' THEN lease_start IS NULL
           WHEN 'remaining_lease' THEN years_left IS NULL
           WHEN 'resale_price' THEN price IS NULL END) AS unreadable
FROM cells
GROUP BY ALL
