SELECT town, flat_type, count(*) AS sales, avg(lease) AS avg_lease,
       CASE WHEN count(*) >= 10 AND count(DISTINCT years_left::HUGEINT * 12 + months_left) > 1
            THEN exp(regr_slope(ln(unit_price), lease)) END AS factor_per_year
FROM unit_priced_sales
WHERE years_left IS NOT NULL
GROUP BY town, flat_type
