-- Groups of questions linked by duplicate labels, with the labels that contradict them.
WITH RECURSIVE used AS (
  SELECT qid1, qid2, is_duplicate FROM question_pairs
  WHERE qid1 IS NOT NULL AND qid2 IS NOT NULL AND is_duplicate IS NOT NULL
),
link AS (
  SELECT qid1 AS a, qid2 AS b FROM used WHERE is_duplicate = 1 UNION SELECT qid2, qid1 FROM used WHERE is_duplicate = 1
),
reach AS (
  SELECT qid1 AS qid, qid1 AS other FROM used UNION SELECT qid2, qid2 FROM used
  UNION SELECT r.qid, l.b FROM reach r JOIN link l ON l.a = r.other
),
member AS (SELECT qid, min(other) AS group_id, count(*) AS questions FROM reach GROUP BY qid),
conflict AS (
  SELECT a.group_id, count(*) AS n FROM used u JOIN member a ON a.qid = u.qid1 JOIN member b ON b.qid = u.qid2
  WHERE u.is_duplicate = 0 AND a.group_id = b.group_id GROUP BY a.group_id
)
SELECT qid, group_id, questions, coalesce(n, 0) AS conflicts FROM member LEFT JOIN conflict USING (group_id)
