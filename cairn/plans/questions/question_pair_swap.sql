-- Labelled pairs as stored and with their questions swapped.
SELECT id::BIGINT AS id, false AS swapped, question1, question2, is_duplicate::INTEGER AS is_duplicate
FROM question_pairs WHERE is_duplicate IS NOT NULL
UNION ALL
SELECT id::BIGINT, true, question2, question1, is_duplicate::INTEGER FROM question_pairs WHERE is_duplicate IS NOT NULL
