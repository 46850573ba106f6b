-- Each line's pair, or why it has none.
WITH parsed AS (
    SELECT *, split_part(line, ',', 1) AS key_text, split_part(line, ',', 2) AS value_text,
           try_cast(value_text AS INT) AS number,
           CASE WHEN value_text = '' THEN 'no_value'
                WHEN NOT regexp_full_match(value_text, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN number IS NULL THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM text_lines
)
SELECT seq, verdict, if(verdict = 'ok', key_text, NULL) AS line_key,
       if(verdict = 'ok', number, NULL) AS line_value
FROM parsed
