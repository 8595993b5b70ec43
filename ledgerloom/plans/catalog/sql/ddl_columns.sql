-- uses: column_definitions
SELECT table_id, position, column_name, description, tags FROM column_definitions
