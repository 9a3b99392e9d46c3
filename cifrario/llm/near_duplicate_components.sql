WITH RECURSIVE words AS (
  SELECT doc_id,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+') AS w
  FROM documents
),
numbered AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM words),
shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER d, lead(word, 2) OVER d) AS shingle
  FROM numbered WINDOW d AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place = 0 OR place + 3 <= n
),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
),
reached AS (
  SELECT doc_id, doc_id AS goal FROM documents
  UNION SELECT doc_id, other FROM reached JOIN links ON one = goal
)
SELECT doc_id, n AS n_shingles, min(goal) AS component_id, doc_id = min(goal) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
