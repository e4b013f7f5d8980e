WITH names AS (
    SELECT unnest(['id', 'room_id', 'noted_date', 'temp', 'out_in']) AS column_name
), cells AS (
    SELECT unnest(['id', 'room_id', 'noted_date', 'temp', 'out_in']) AS column_name,
        unnest([id, room_id, noted_date, temp, out_in]) AS cell
    FROM raw_readings
), counts AS (
    SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS "nulls",
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empties,
    coalesce(sum(n) FILTER (cell IN (
        'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    )), 0)::BIGINT AS marks,
    count(cell) AS distinct_values,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(n) FILTER (cell IS NOT NULL) AS top_count
FROM names LEFT JOIN counts USING (column_name) GROUP BY column_name
