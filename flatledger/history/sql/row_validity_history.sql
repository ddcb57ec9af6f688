SELECT unique_id, min(snapshot_date) AS valid_from, arg_max_null(day_after, step) AS valid_to
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY unique_id ORDER BY step) AS run
    FROM numbered JOIN archive_days USING (snapshot_date)
    WHERE feed = 'archive'
)
GROUP BY unique_id, run
