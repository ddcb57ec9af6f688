SELECT date,
       count(*) FILTER (feed = 'archive') AS rows_before,
       count(*) FILTER (feed = 'today') AS rows_added,
       count(*) AS rows_after,
       sum(price) AS total_price
FROM main_of_snapshots
JOIN calendar USING (date) LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
GROUP BY ALL
