-- Every non-empty line after the header of the delivered catalog files, cut into fields.
WITH decoded AS (
    SELECT file_name, received_at,
           array_to_string(
               list_transform(regexp_extract_all(hex(file_bytes), '..'),
                              lambda byte: chr(CAST('0x' || byte AS INTEGER))), '') AS content
    FROM source_files
    WHERE file_name LIKE '%.csv'
), split AS (
    SELECT file_name, received_at, string_split_regex(content, '\r?\n') AS lines FROM decoded
), lines AS (
    SELECT file_name, received_at, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS raw_line
    FROM split
), cut AS (
    SELECT *,
           list_transform(
               regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS texts
    FROM lines
    WHERE line_no > 1 AND raw_line <> ''
)
SELECT file_name, received_at, line_no, raw_line, CAST(len(texts) AS INTEGER) AS n_fields,
       list_transform(texts, lambda f: CASE WHEN NOT list_contains(
           ['', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], f)
           THEN f END) AS f
FROM cut
