-- uses: layout_requests, model_texts
-- Brute force: every requested name is tried on every model.
WITH wanted AS (
    SELECT row_id, score, lower(unnest(partition_columns || cluster_columns)) AS name FROM layout_requests
), substrings AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT name FROM wanted)
    JOIN (SELECT model, lower(sql_text) AS lowered FROM model_texts) ON contains(lowered, name)
), occurrences AS (
    SELECT model, name FROM substrings
    WHERE regexp_matches(' ' || replace(lowered, name, 'X') || ' ', '[^\pL\pN_]X[^\pL\pN_]')
)
SELECT model, row_id, score, score = max(score) OVER (PARTITION BY model) AS is_best
FROM wanted JOIN occurrences USING (name)
GROUP BY model, row_id, score
HAVING count(*) = score
