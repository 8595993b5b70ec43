-- uses: inventory_resolve, column_definitions, model_sql_index
WITH RECURSIVE model_columns AS (
    SELECT model, upstream_models, lower(column_name) AS column_key,
           bool_or(list_contains(tag_values, 'red')) AS is_red
    FROM model_sql_index JOIN inventory_resolve ON table_key = model JOIN column_definitions USING (table_id)
    GROUP BY ALL
), steps AS (
    SELECT model, column_key, unnest(upstream_models) AS upstream FROM model_columns WHERE NOT is_red
), paths AS (
    SELECT model, column_key, [model] AS path FROM model_columns WHERE is_red
    UNION ALL
    SELECT steps.model, steps.column_key, list_append(path, steps.model)
    FROM paths JOIN steps ON upstream = paths.model AND steps.column_key = paths.column_key
    WHERE NOT list_contains(path, steps.model)
)
SELECT DISTINCT ON (model, column_key) model, column_key, (len(path) - 1)::INT AS distance, path[1] AS origin_model
FROM paths WHERE distance > 0
ORDER BY distance, origin_model
