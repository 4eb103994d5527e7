-- Responses whose body is not a JSON object with an array-valued articles field.
SELECT response_id, run_date, stock, body
FROM news_payloads
WHERE NOT coalesce(try(json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'),
                   false)
