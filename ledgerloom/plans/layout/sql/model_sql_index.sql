-- uses: model_texts
SELECT model, sql_path, copies,
       list_sort(list_distinct([lower(name[2:-2]) FOR name IN regexp_extract_all(
           sql_text, '\{\{\s*ref\s*\(\s*(''\w+''|"\w+")\s*\)\s*\}\}', 1)])) AS upstream_models
FROM model_texts
