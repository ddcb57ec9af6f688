SELECT enquiry_id, count(price) AS sales, count(*) FILTER (price <= budget) AS within_budget,
       within_budget / nullif(count(price), 0) AS share,
       max(area) FILTER (price <= budget AND area > 0) AS largest_area
FROM enquiries e
LEFT JOIN priced_sales s
    ON e.town = s.town AND e.flat_type = s.flat_type AND date BETWEEN first_recent AND last_recent
WHERE budget IS NOT NULL
GROUP BY enquiry_id
