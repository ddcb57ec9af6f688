SELECT d.snapshot_date, date,
       count(*) FILTER (a.snapshot_date = day_before) AS sales_before,
       count(*) FILTER (a.snapshot_date > day_before) AS sales_after,
       avg(price) FILTER (a.snapshot_date = day_before) AS avg_price_before,
       avg(price) FILTER (a.snapshot_date > day_before) AS avg_price_after
FROM archive a
JOIN calendar USING (date)
JOIN archive_days d ON a.snapshot_date BETWEEN day_before AND d.snapshot_date
GROUP BY d.snapshot_date, date
HAVING sales_before != sales_after
    OR 2 * count(price) FILTER (a.snapshot_date = day_before) != count(price)
    OR sum(CASE WHEN a.snapshot_date = day_before THEN -price ELSE price END) != 0
