-- An echo of each good line, and a match for each even value.
WITH parsed AS (
    SELECT *, split_part(line, ',', 1) AS key_text, split_part(line, ',', 2) AS value_text,
           try_cast(value_text AS INT) AS number,
           CASE WHEN value_text = '' THEN 'no_value'
                WHEN NOT regexp_full_match(value_text, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN number IS NULL THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM text_lines
)
SELECT 'ECHO' AS tag, format('({},{})', key_text, number) AS line
FROM parsed
WHERE verdict = 'ok'
UNION ALL
SELECT 'MATCH', format('Start: [({},{})]', key_text, number)
FROM parsed
WHERE verdict = 'ok' AND number % 2 = 0
