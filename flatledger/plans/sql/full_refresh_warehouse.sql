SELECT 'clean_transactions' AS table_name, count(*) AS row_count, sum(price) AS total_price
FROM main_of_snapshots
UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar
UNION ALL SELECT 'dim_storey', count(*), NULL FROM storeys
UNION ALL SELECT 'dim_town', count(*), NULL FROM towns
UNION ALL
SELECT 'fact_transactions', count(*), sum(price)
FROM main_of_snapshots
JOIN calendar USING (date) LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
