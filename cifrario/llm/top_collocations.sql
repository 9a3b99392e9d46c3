WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
  )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counted AS (
  SELECT lang, phrase, count(*) AS a
  FROM (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
      lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
  )
  GROUP BY ALL HAVING a >= 30
),
candidates AS (
  SELECT *, string_split(phrase, ' ') AS words FROM counted WHERE contains(phrase, ' ')
),
inside AS (
  SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
  FROM (SELECT *, unnest(range(i + 1, len(words) + 1)) AS j
    FROM (SELECT lang, words, a, unnest(range(1, len(words))) AS i FROM candidates))
  WHERE j - i + 1 < len(words) GROUP BY ALL
),
weakest AS (
  SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r,
    (2000000 * c.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
  JOIN counted head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
  JOIN counted tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE longer IS NULL OR 100 * longer < 80 * a
QUALIFY rank <= 2000
