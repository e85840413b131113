-- Repeatable 10% holdout: the first 8 hex digits of md5('1234:' || id) as a fraction of 2^32.
SELECT id::BIGINT AS id,
       (('0x' || substring(md5('1234:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0) < 0.1 AS holdout
FROM question_pairs WHERE is_duplicate IS NOT NULL
