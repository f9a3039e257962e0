-- Every landed row of request_feed with every field parsed (values kept even on rows with
-- a parse error) and the row's first parse error, stated independently of the Spark plan
-- (DuckDB dialect). Rows repeated exactly get a copy number.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_row) AS copy_no
    FROM request_feed
),
trimmed AS (
    SELECT
        src_file, src_row, copy_no, field_count,
        regexp_replace(unique_key, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k,
        regexp_replace(created_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cr,
        regexp_replace(closed_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cl,
        regexp_replace(complaint_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ct,
        CASE WHEN descriptor IS NULL OR descriptor = '' THEN NULL
             ELSE regexp_replace(descriptor, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS ds,
        CASE WHEN borough IS NULL OR borough = '' THEN NULL
             ELSE upper(regexp_replace(borough, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS bo,
        regexp_replace(latitude, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS la,
        regexp_replace(longitude, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS lo
    FROM numbered
),
typed AS (
    SELECT
        src_file, src_row, copy_no, field_count,
        CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS unique_key,
        CASE
            WHEN regexp_full_match(cr, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(cr, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(cr, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (?i:am|pm)')
                THEN coalesce(
                    try_strptime(upper(cr), '%m/%d/%Y %I:%M:%S %p'),
                    CASE WHEN (upper(right(cr, 2)) = 'PM' AND CAST(regexp_extract(cr, ' ([0-9]{1,2}):', 1) AS INT) BETWEEN 13 AND 23)
                           OR (upper(right(cr, 2)) = 'AM' AND CAST(regexp_extract(cr, ' ([0-9]{1,2}):', 1) AS INT) = 0)
                         THEN try_strptime(left(cr, length(cr) - 3), '%m/%d/%Y %H:%M:%S') END)
            WHEN regexp_full_match(cr, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(cr, '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(cr, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(cr, '%Y-%m-%d')
        END AS created_at,
        cl,
        CASE
            WHEN regexp_full_match(cl, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(cl, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(cl, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (?i:am|pm)')
                THEN coalesce(
                    try_strptime(upper(cl), '%m/%d/%Y %I:%M:%S %p'),
                    CASE WHEN (upper(right(cl, 2)) = 'PM' AND CAST(regexp_extract(cl, ' ([0-9]{1,2}):', 1) AS INT) BETWEEN 13 AND 23)
                           OR (upper(right(cl, 2)) = 'AM' AND CAST(regexp_extract(cl, ' ([0-9]{1,2}):', 1) AS INT) = 0)
                         THEN try_strptime(left(cl, length(cl) - 3), '%m/%d/%Y %H:%M:%S') END)
            WHEN regexp_full_match(cl, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(cl, '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(cl, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(cl, '%Y-%m-%d')
        END AS closed_at,
        coalesce(ct, '') AS complaint_type,
        ds AS descriptor,
        bo AS borough,
        CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(la AS DOUBLE)
             WHEN regexp_full_match(lower(la), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
             WHEN regexp_full_match(lower(la), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
             WHEN regexp_full_match(lower(la), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo AS DOUBLE)
             WHEN regexp_full_match(lower(lo), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
             WHEN regexp_full_match(lower(lo), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
             WHEN regexp_full_match(lower(lo), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS longitude
    FROM trimmed
),
parsed AS (
    SELECT *,
        CASE WHEN field_count IS DISTINCT FROM 8 THEN 'malformed_row'
             WHEN unique_key IS NULL THEN 'bad_key'
             WHEN created_at IS NULL THEN 'bad_created'
             WHEN cl IS NOT NULL AND cl <> '' AND closed_at IS NULL THEN 'bad_closed'
        END AS parse_error
    FROM typed
)
SELECT * FROM parsed
