WITH lines AS (
    SELECT table_id, trim(unnest(string_split(ddl, chr(10))), E' \t\r\f' || chr(11)) AS line,
           generate_subscripts(string_split(ddl, chr(10)), 1) AS line_number
    FROM warehouse_tables
), named AS (
    SELECT *, regexp_extract(line, '^("[^"]+"|\w+)\s', 1) AS written_name,
           regexp_extract(regexp_replace(line, '(?is) COMMENT ''.*', ''), '(?is)WITH TAG \((.*?)\)', 1) AS tag_text,
           list_filter(list_zip(regexp_extract_all(tag_text, '([\w.]+) *= *''([^'']*)''', 1),
                                regexp_extract_all(tag_text, '([\w.]+) *= *''([^'']*)''', 2)),
                       lambda pair: pair[2] <> '') AS pairs
    FROM lines
    WHERE line_number > 1 AND upper(written_name) NOT IN ('', 'CONSTRAINT', 'PRIMARY', 'UNIQUE', 'FOREIGN')
)
SELECT table_id, (row_number() OVER (PARTITION BY table_id ORDER BY line_number))::INT AS position,
       trim(written_name, '"') AS column_name, regexp_extract(line, '(?is) COMMENT ''(.*)''', 1) AS description,
       [pair[1] || ': ' || pair[2] FOR pair IN pairs] AS tags,
       [lower(pair[2]) FOR pair IN pairs] AS tag_values,
       'policy/' || list_min(list_intersect(tag_values, ['amber', 'red'])) AS policy_tag
FROM named
