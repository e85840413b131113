-- Token vocabulary of all question texts, ids from 1 by descending count, ties by token.
WITH t AS (
  SELECT id, 1 AS side, coalesce(question1, '') AS text FROM question_pairs
  UNION ALL SELECT id, 2, coalesce(question2, '') FROM question_pairs
),
tok AS (
  SELECT id, side, list_filter(string_split(translate(lower(text), ('!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' || chr(9) || '' || chr(10) || ''), '                                 '), ' '), lambda x: x <> '') AS tokens FROM t
),
occ AS (SELECT id, side, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tok),
vocab AS (
  SELECT token, token_id, count FROM (
    SELECT token, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id
    FROM occ GROUP BY token
  ) WHERE token_id < 200000
)
SELECT token, token_id::INTEGER AS token_id, count::BIGINT AS count FROM vocab
