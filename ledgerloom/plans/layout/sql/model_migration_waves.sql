-- uses: model_sql_index
WITH RECURSIVE edges AS (
    SELECT * FROM (SELECT model, unnest(upstream_models) AS upstream FROM model_sql_index)
    WHERE upstream IN (SELECT model FROM model_sql_index)
), ancestry AS (
    FROM edges
    UNION SELECT edges.model, ancestry.upstream FROM edges JOIN ancestry ON ancestry.model = edges.upstream
), blocked AS (
    SELECT model FROM ancestry WHERE upstream IN (SELECT model FROM ancestry WHERE model = upstream)
), depths AS (
    SELECT model, 0 AS depth FROM model_sql_index ANTI JOIN edges USING (model)
    UNION SELECT edges.model, depth + 1 FROM edges JOIN depths ON depths.model = upstream
    WHERE edges.model NOT IN (FROM blocked)
)
SELECT model, (SELECT count(*) FROM edges WHERE edges.model = m.model)::INT AS known_inputs,
       (len(upstream_models) - (SELECT count(*) FROM edges WHERE edges.model = m.model))::INT AS missing_inputs,
       (SELECT max(depth) FROM depths WHERE depths.model = m.model) AS wave
FROM model_sql_index AS m
