WITH counted AS (
    SELECT snapshot_date, date, count(*) AS copies,
           [month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
            lease_commence_date, remaining_lease, resale_price] AS texts
    FROM archive
    GROUP BY ALL
),
excess AS (
    SELECT snapshot_date, datediff('month', date, snapshot_date) AS lag_months,
           copies - coalesce(max(copies) OVER (
               PARTITION BY texts ORDER BY snapshot_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_copies
    FROM counted
),
lags AS (
    SELECT snapshot_date, lag_months, sum(new_copies)::BIGINT AS new_rows
    FROM excess JOIN archive_days USING (snapshot_date)
    WHERE new_copies > 0 AND step > 1
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(o.new_rows) FILTER (o.lag_months <= l.lag_months) / sum(o.new_rows)
        FROM lags o
        WHERE o.snapshot_date = l.snapshot_date AND o.lag_months IS NOT NULL) AS cumulative_share
FROM lags l
