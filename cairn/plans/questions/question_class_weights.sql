-- Class weight per labelled pair.
SELECT id::BIGINT AS id, is_duplicate::INTEGER AS is_duplicate,
       CASE WHEN is_duplicate = 1 THEN 0.472001959 ELSE 1.309028344 END::DOUBLE AS weight
FROM question_pairs WHERE is_duplicate IS NOT NULL
