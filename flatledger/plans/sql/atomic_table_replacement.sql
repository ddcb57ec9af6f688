WITH facts AS (
    SELECT feed, price FROM main_of_snapshots
    JOIN calendar USING (date) LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
),
stored (table_name, price, is_old, is_new) AS (
    SELECT 'staging', price, true, false FROM archive
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM resale_archive)
    UNION ALL SELECT 'staging', price, false, true FROM today
    UNION ALL SELECT 'main', price, feed = 'archive', true FROM main_of_snapshots
    UNION ALL SELECT 'dim_date', NULL, date < DATE '2025-06-30', true FROM calendar
    UNION ALL SELECT 'dim_storey', NULL, true, true FROM storeys
    UNION ALL SELECT 'dim_town', NULL, true, true FROM towns
    UNION ALL SELECT 'fact_transactions', price, feed = 'archive', true FROM facts
)
SELECT table_name, phase,
       count(*) FILTER (if(phase = 'after', is_new, is_old)) AS row_count,
       sum(price) FILTER (if(phase = 'after', is_new, is_old)) AS total_price
FROM unnest(['staging', 'main', 'dim_date', 'dim_storey', 'dim_town', 'fact_transactions'])
     names (table_name)
LEFT JOIN stored USING (table_name)
CROSS JOIN unnest(['before', 'failed', 'after']) phases (phase)
GROUP BY ALL
