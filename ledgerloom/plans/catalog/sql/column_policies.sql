-- uses: column_definitions
SELECT table_id, position, column_name, tag_values, policy_tag FROM column_definitions
