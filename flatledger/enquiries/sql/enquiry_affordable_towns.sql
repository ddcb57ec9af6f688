WITH medians AS (
    SELECT flat_type, last_recent, town, median(price::DOUBLE) AS median_price
    FROM (SELECT DISTINCT flat_type, first_recent, last_recent FROM enquiries)
    JOIN priced_sales USING (flat_type)
    WHERE date BETWEEN first_recent AND last_recent AND town IN (SELECT town FROM towns)
    GROUP BY ALL
)
SELECT enquiry_id, count(m.town) AS affordable_towns,
       list(m.town ORDER BY median_price DESC, m.town)[1:least(count(m.town), 3)] AS top_towns
FROM enquiries e
LEFT JOIN medians m
    ON e.flat_type = m.flat_type AND e.last_recent = m.last_recent AND median_price <= budget
WHERE budget IS NOT NULL
GROUP BY enquiry_id
