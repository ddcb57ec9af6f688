WITH carried AS (
    SELECT day_after AS snapshot_date, a.* EXCLUDE (snapshot_date)
    FROM resale_archive a JOIN archive_days USING (snapshot_date)
),
remainders AS (
    SELECT *, false AS is_new FROM (FROM carried EXCEPT ALL FROM resale_archive)
    UNION ALL
    SELECT *, true FROM (FROM resale_archive EXCEPT ALL FROM carried)
),
pairs AS (
    SELECT * EXCLUDE (resale_price, is_new),
           min(resale_price) FILTER (NOT is_new) AS old_price,
           min(resale_price) FILTER (is_new) AS new_price
    FROM remainders
    GROUP BY ALL
    HAVING count(*) FILTER (is_new) = 1 AND count(*) FILTER (NOT is_new) = 1
),
prices AS (SELECT DISTINCT resale_price, price FROM archive WHERE price > 0)
SELECT pairs.*, later.price / earlier.price AS price_ratio
FROM pairs
LEFT JOIN prices earlier ON earlier.resale_price = old_price
LEFT JOIN prices later ON later.resale_price = new_price
