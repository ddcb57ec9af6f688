SELECT *, count(*) AS copies FROM resale_snapshot GROUP BY ALL HAVING copies > 1
