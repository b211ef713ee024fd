-- The built-in distance counts bytes, so each pair of names is first spelt in one-byte letters.
WITH people AS (
    SELECT client_id, date_of_birth, passport_num, lower(trim(first_name, ' ')) AS first_name,
           regexp_extract_all(lower(trim(last_name, ' ')), '(?s).') AS letters
    FROM {{live client_history}}
    WHERE last_name IS NOT NULL
), pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b,
           a.passport_num = b.passport_num AS same_passport,
           [
               array_to_string([chr(list_position(alphabet, x)) FOR x IN name], '')
               FOR name IN [a.letters, b.letters]
           ] AS names
    FROM people a
    JOIN people b USING (date_of_birth, first_name),
    LATERAL (SELECT list_distinct(a.letters || b.letters) AS alphabet)
    WHERE a.client_id < b.client_id
)
SELECT client_a, client_b, min(levenshtein(names[1], names[2]))::INTEGER AS name_distance,
       bool_or(same_passport IS TRUE) AS same_passport
FROM pairs
WHERE levenshtein(names[1], names[2]) <= 2
GROUP BY ALL
