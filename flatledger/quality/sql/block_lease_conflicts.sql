SELECT town, street_name, block,
       list(lease_start ORDER BY lease_start) AS years,
       first(lease_start ORDER BY copies DESC, lease_start) AS usual_year,
       sum(copies)::BIGINT AS row_count,
       (sum(copies) - max(copies))::BIGINT AS deviating_rows
FROM (SELECT town, street_name, block, lease_start, count(*) AS copies FROM today GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
