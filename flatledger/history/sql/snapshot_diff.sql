WITH counted AS (
    SELECT * EXCLUDE (snapshot_date),
           count(snapshot_date) AS copies_before,
           count(*) - count(snapshot_date) AS copies_after
    FROM (
        FROM resale_archive WHERE snapshot_date = (SELECT max(snapshot_date) FROM resale_archive)
        UNION ALL BY NAME
        FROM resale_snapshot
    )
    GROUP BY ALL
)
SELECT *,
       CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed'
            WHEN copies_after > copies_before THEN 'more_copies' ELSE 'fewer_copies' END AS change
FROM counted
WHERE copies_before != copies_after
