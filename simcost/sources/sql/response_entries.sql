WITH arrays AS (
    SELECT response_id, supplier, endpoint, invref,
           json_extract(
               CASE WHEN json_valid(body) THEN body END,
               CASE endpoint WHEN 'sim_list' THEN '$.sims' WHEN 'sim_page' THEN '$.data.sims' ELSE '$' END
           ) AS found
    FROM api_responses
), entries AS (
    SELECT * EXCLUDE (found), unnest(json_extract(found, '$[*]')) AS entry,
           CAST(generate_subscripts(json_extract(found, '$[*]'), 1) AS INTEGER) AS position
    FROM arrays
    WHERE json_type(found) = 'ARRAY'
)
SELECT * FROM entries WHERE json_type(entry) = 'OBJECT'
