-- Labelling over `parsed` (the rows of parsed_feed.sql): the first parsed row per key in
-- source order survives, later ones are duplicates, then the rules apply in order
-- (DuckDB dialect).
WITH ranked AS (
    SELECT *,
        CASE WHEN parse_error IS NULL
             THEN row_number() OVER (PARTITION BY parse_error IS NULL, unique_key ORDER BY src_file, src_row, copy_no)
        END AS key_rank
    FROM parsed
)
SELECT
    src_file, src_row, copy_no,
    CASE WHEN parse_error IS NULL THEN unique_key END AS unique_key,
    CASE WHEN parse_error IS NULL THEN created_at END AS created_at,
    CASE WHEN parse_error IS NULL THEN closed_at END AS closed_at,
    CASE WHEN parse_error IS NULL THEN complaint_type END AS complaint_type,
    CASE WHEN parse_error IS NULL THEN descriptor END AS descriptor,
    CASE WHEN parse_error IS NULL THEN borough END AS borough,
    CASE WHEN parse_error IS NULL THEN latitude END AS latitude,
    CASE WHEN parse_error IS NULL THEN longitude END AS longitude,
    parse_error,
    CASE
        WHEN parse_error IS NOT NULL THEN parse_error
        WHEN key_rank > 1 THEN 'duplicate'
        WHEN unique_key <= 0 THEN 'non_positive_key'
        WHEN borough IS NOT NULL AND borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN 'bad_borough'
        WHEN latitude IS NOT NULL AND longitude IS NOT NULL
             AND NOT (latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4) THEN 'out_of_bounds'
        WHEN closed_at IS NOT NULL AND closed_at < created_at THEN 'closed_before_created'
        ELSE 'clean'
    END AS disposition
FROM ranked
