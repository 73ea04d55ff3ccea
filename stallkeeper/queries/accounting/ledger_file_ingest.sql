WITH files AS (
    SELECT *, ',' AS sep, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
    FROM landed_files
    WHERE kind = 'ledger_csv'
),
split AS (
    SELECT file_id, kind, number - 1 AS record_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(sep || text, sep || '((?:"[^"]*"|[^"' || sep || '])*)', 1)
    ] AS cells
    FROM (SELECT file_id, kind, sep, unnest(texts) AS text, generate_subscripts(texts, 1) AS number FROM files)
),
records AS (
    SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM split QUALIFY record_no > 0
),
whole AS (
    SELECT file_id, record_no, CASE WHEN len(cells) = 11 THEN cells END AS cells FROM records
)
SELECT file_id, record_no, nullif(cells[3], '-') AS order_id, cells[8] AS entry_type, cells[7] AS description,
    TRY_CAST(regexp_extract(trim(translate(cells[9], '$,', ''), ' '), '^[+-]?[0-9]{1,12}(\.[0-9]+)?$')
        AS DECIMAL(18, 2)) AS amount,
    try_strptime(replace(cells[1], '.', ''), '%b %d, %Y, %I:%M %p') AT TIME ZONE 'UTC' AS created_at,
    CASE
        WHEN cells IS NULL THEN 'bad_width'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN created_at IS NULL THEN 'bad_time'
    END AS problem
FROM whole
