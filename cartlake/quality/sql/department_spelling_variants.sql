-- DuckDB's edit distance counts bytes, so each pair is first rewritten with one byte for each of its characters.
WITH counts AS (
    SELECT product_department AS name, count(*) AS size FROM valid_events WHERE name IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT variant.name AS product_department, other.name AS suggested_department, variant.size AS variant_rows,
           other.size AS suggested_rows, list_distinct(string_split(variant.name || other.name, '')) AS alphabet
    FROM counts variant JOIN counts other ON other.size >= 10 * variant.size
)
SELECT product_department, suggested_department,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(product_department, '')], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(suggested_department, '')], '')
       )::INT AS distance,
       variant_rows, suggested_rows
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY product_department
                           ORDER BY distance, suggested_rows DESC, suggested_department) = 1
