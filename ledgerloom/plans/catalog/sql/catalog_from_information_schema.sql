-- uses: inventory_resolve
WITH listed AS (
    SELECT table_id, entry.column_name AS column_name, min(entry.ordinal_position) AS ordinal
    FROM (SELECT table_id, unnest(info_columns) AS entry FROM warehouse_tables)
    WHERE entry.column_name IS NOT NULL
    GROUP BY ALL
)
SELECT i.database_name, i.schema_name, table_key AS model,
       (row_number() OVER (PARTITION BY table_key ORDER BY ordinal NULLS LAST, column_name))::INT AS position,
       column_name,
       [tag.tag_name || ': ' || tag.tag_value FOR tag IN coalesce(tag_refs, [])
        IF tag.column_name = listed.column_name AND tag.tag_name <> '' AND tag.tag_value <> ''] AS tags
FROM inventory_resolve AS i JOIN listed USING (table_id) JOIN warehouse_tables USING (table_id)
