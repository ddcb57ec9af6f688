-- In a warehouse that has just been built, only the hand-kept lists can make a check fail.
WITH fact AS (FROM sales LEFT JOIN towns USING (town) LEFT JOIN storeys USING (low))
FROM (VALUES
    ('dim_date', 'missing_key', 0),
    ('dim_date', 'repeated_key', 0),
    ('dim_date', 'unlisted_key', 0),
    ('dim_town', 'missing_key', (SELECT count(*) - count(town_id) FROM towns)),
    ('dim_town', 'repeated_key', (SELECT count(town_id) - count(DISTINCT town_id) FROM towns)),
    ('dim_town', 'unlisted_key', 0),
    ('dim_storey', 'missing_key', (SELECT count(*) - count(storey_id) FROM storeys)),
    ('dim_storey', 'repeated_key',
     (SELECT count(storey_id) - count(DISTINCT storey_id) FROM storeys)),
    ('dim_storey', 'unlisted_key', 0),
    ('clean_transactions', 'repeated_key', 0),
    ('fact_transactions', 'missing_sale', 0),
    ('fact_transactions', 'unknown_sale', 0),
    ('fact_transactions', 'multiplied_sale',
     (SELECT count(*) FROM fact) - (SELECT count(*) FROM sales))
) results(table_name, "check", failing_rows)
