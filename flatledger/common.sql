-- Named subqueries that the statements in each package's sql folder may use.
WITH
-- Each field of each downloaded file, with the comma or line end that follows it.
csv_tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
                                  '"(?:[^"]|"")*"?[^,\n]*[,\n]?|[^,\n]*[,\n]') AS tokens
        FROM resale_downloads
    )
),
csv_fields AS (
    SELECT *,
           regexp_full_match(token, '"(?:[^"]|"")*') AS is_open,
           regexp_extract(regexp_replace(token, '(,|\r?\n)$', ''),
                          '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'bare']) AS parts,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM csv_tokens
),
csv_records AS (
    SELECT file_id,
           row_number() OVER (PARTITION BY file_id ORDER BY line) = 1 AS is_header,
           list(replace(parts.quoted, '""', '"') || parts.bare ORDER BY place) AS fields,
           bool_or(is_open) AS is_open
    FROM csv_fields
    GROUP BY file_id, line
    HAVING count(*) > 1 OR NOT regexp_full_match(min(token), '\r?\n')
),
csv_files AS (
    SELECT *,
           list_filter(wanted, lambda name: NOT list_contains(header, name)) AS absent,
           CASE WHEN header IS NULL THEN 'empty'
                WHEN has_open_quote THEN 'open_quote'
                WHEN len(absent) > 0 THEN 'missing_column'
                WHEN widest > len(header) THEN 'surplus_field'
                ELSE 'ok' END AS status
    FROM (
        SELECT file_id, snapshot_date, any_value(fields) FILTER (is_header) AS header,
               bool_or(is_open) AS has_open_quote, max(len(fields)) AS widest,
               ['month', 'town', 'flat_type', 'block', 'street_name', 'storey_range',
                'floor_area_sqm', 'flat_model', 'lease_commence_date', 'remaining_lease',
                'resale_price'] AS wanted
        FROM resale_downloads LEFT JOIN csv_records USING (file_id)
        GROUP BY file_id, snapshot_date
    )
),
landed AS (
    SELECT snapshot_date, v[1] AS month, v[2] AS town, v[3] AS flat_type, v[4] AS block,
           v[5] AS street_name, v[6] AS storey_range, v[7] AS floor_area_sqm, v[8] AS flat_model,
           v[9] AS lease_commence_date, v[10] AS remaining_lease, v[11] AS resale_price
    FROM (
        SELECT snapshot_date,
               list_transform(
                   list_transform(wanted, lambda name: fields[list_position(header, name)]),
                   lambda text: CASE WHEN text NOT IN (
                       '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                       '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                       'nan', 'null') THEN text END) AS v
        FROM csv_files JOIN csv_records USING (file_id)
        WHERE status = 'ok' AND NOT is_header
    )
),
-- The raw rows of all three feeds, with their hash and the values read from their texts.
published AS NOT MATERIALIZED (
    SELECT *,
           md5(concat(month, '|', town, '|', flat_type, '|', block, '|', street_name, '|',
                      storey_range, '|', floor_area_sqm, '|', flat_model, '|',
                      lease_commence_date, '|', remaining_lease, '|', resale_price)) AS row_md5sum,
           ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_form,
           CASE WHEN regexp_full_match(trim(month, blanks), '\d{4}-\d\d?')
                     AND NOT contains(month, '0000')
                THEN try_cast(trim(month, blanks) || '-01' AS DATE) END AS date,
           year(date) AS year,
           CASE WHEN regexp_full_match(trim(floor_area_sqm, blanks), number_form)
                     AND isfinite(try_cast(trim(floor_area_sqm, blanks) AS DOUBLE))
                THEN try_cast(trim(floor_area_sqm, blanks) AS DOUBLE) END AS area,
           CASE WHEN regexp_full_match(trim(resale_price, blanks), number_form)
                THEN try_cast(trim(resale_price, blanks) AS DECIMAL(38, 9)) END AS price,
           CASE WHEN regexp_full_match(trim(lease_commence_date, blanks), '[+-]?\d+')
                THEN try_cast(trim(lease_commence_date, blanks) AS BIGINT) END AS lease_start,
           try_cast(regexp_extract(storey_range, '^(\d+)', 1) AS BIGINT) AS low,
           try_cast(regexp_extract(storey_range, 'TO (\d+)', 1) AS BIGINT) AS high,
           try_cast(regexp_extract(remaining_lease, '(\d+) years', 1) AS BIGINT) AS years_left,
           coalesce(try_cast(regexp_extract(remaining_lease, '(\d+) month', 1) AS BIGINT), 0)
               AS months_left,
           years_left + months_left / 12 AS lease,
           CASE WHEN lease >= 75 THEN '75+ years' WHEN lease >= 60 THEN '60-75 years'
                WHEN lease >= 30 THEN '30-60 years' ELSE '0-30 years' END AS lease_value_category,
           CASE WHEN price < 400000 THEN 'Budget Range (< $400k)'
                WHEN price < 600000 THEN 'Medium Range ($400k-$600k)'
                WHEN price < 800000 THEN 'High Range ($600k-$800k)'
                ELSE 'Premium Range ($800k+)' END AS price_tier
    FROM (
        SELECT 'archive' AS feed, * FROM resale_archive
        UNION ALL BY NAME
        SELECT 'today' AS feed, DATE '9999-12-31' AS snapshot_date, * FROM resale_snapshot
        UNION ALL BY NAME
        SELECT 'downloads' AS feed, * FROM landed
    )
),
today AS NOT MATERIALIZED (FROM published WHERE feed = 'today'),
archive AS NOT MATERIALIZED (FROM published WHERE feed = 'archive'),
numbered AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY feed, snapshot_date, row_md5sum
               ORDER BY month NULLS FIRST, town NULLS FIRST, block NULLS FIRST,
                        street_name NULLS FIRST, flat_type NULLS FIRST, storey_range NULLS FIRST,
                        floor_area_sqm NULLS FIRST, flat_model NULLS FIRST,
                        lease_commence_date NULLS FIRST, remaining_lease NULLS FIRST,
                        resale_price NULLS FIRST) AS row_counter,
           row_md5sum || '-' || row_counter AS unique_id
    FROM published
),
-- The same rows with the columns of the main table gathered in main_row.
staged AS NOT MATERIALIZED (
    SELECT *,
           struct_pack(unique_id, row_md5sum, row_counter, month, town, flat_type, block,
                       street_name, storey_range, floor_area_sqm := area, flat_model,
                       lease_commence_date := lease_start, remaining_lease,
                       resale_price := price) AS main_row
    FROM numbered
),
main_of_snapshots AS (
    FROM staged WHERE feed != 'downloads'
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY snapshot_date) = 1
),
main_of_downloads AS (
    FROM staged WHERE feed = 'downloads'
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY snapshot_date) = 1
),
archive_days AS (
    SELECT snapshot_date, row_number() OVER by_day AS step,
           lag(snapshot_date) OVER by_day AS day_before,
           lead(snapshot_date) OVER by_day AS day_after
    FROM (SELECT DISTINCT snapshot_date FROM resale_archive)
    WINDOW by_day AS (ORDER BY snapshot_date)
),
towns AS (SELECT DISTINCT * FROM town_lookup),
storeys AS (
    SELECT *,
           try_cast(regexp_extract(storey_range, '^(\d+)', 1) AS BIGINT) AS low,
           try_cast(regexp_extract(storey_range, 'TO (\d+)', 1) AS BIGINT) AS high
    FROM storey_lookup
),
calendar AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
               AS date
),
sales AS NOT MATERIALIZED (FROM today SEMI JOIN calendar USING (date)),
priced_sales AS NOT MATERIALIZED (FROM sales WHERE price > 0),
unit_priced_sales AS NOT MATERIALIZED (
    SELECT *, price / area AS unit_price FROM priced_sales WHERE area > 0
),
located_sales AS NOT MATERIALIZED (
    SELECT s.* EXCLUDE (town), t.town, t.region FROM sales s LEFT JOIN towns t ON s.town = t.town
),
enquiries AS (
    SELECT *,
           (date_trunc('month', asked_on) - INTERVAL 12 MONTH)::DATE AS first_recent,
           (date_trunc('month', asked_on) - INTERVAL 1 MONTH)::DATE AS last_recent
    FROM price_enquiries
)
