WITH loaded AS (
    SELECT unique_id, min(snapshot_date) AS first_day FROM staged WHERE feed = 'archive' GROUP BY ALL
),
without_the_day AS (
    FROM staged WHERE feed = 'archive' AND snapshot_date != DATE '2025-04-11'
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY snapshot_date) = 1
),
facts AS (
    SELECT unique_id, count(*) AS fact_rows
    FROM without_the_day
    JOIN calendar USING (date) LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low)
    GROUP BY ALL
)
SELECT unique_id,
       CASE WHEN first_day != DATE '2025-04-11' THEN 'untouched'
            WHEN snapshot_date IS NULL THEN 'removed' ELSE 'reassigned' END AS outcome,
       snapshot_date AS loaded_on, coalesce(fact_rows, 0) AS fact_rows
FROM loaded LEFT JOIN without_the_day USING (unique_id) LEFT JOIN facts USING (unique_id)
