"""DuckDB SQL equivalents of selected corpus queries, run on views named after the input tables."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
  SELECT item_id, words[start : start + width - 1] AS passage
  FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)
),
text_windows AS (
  SELECT doc_id, start, width, words[start : start + width - 1] AS passage
  FROM (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM texts)
  )
),
hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
         string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM text_windows JOIN item_windows USING (passage)
  )
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

STRONGEST_COLLOCATIONS = rf"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         regexp_extract_all(
           unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
         ) AS piece
  FROM documents
),
counts AS (
  SELECT lang, piece[start : start + width - 1] AS words, array_to_string(words, ' ') AS phrase,
         count(*) AS a
  FROM (
    SELECT *, unnest(range(1, len(piece) - width + 2)) AS start FROM pieces, range(1, 5) t(width)
  )
  GROUP BY lang, words
),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
frequent AS (FROM counts WHERE a >= 30),
cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k
  FROM frequent own
  WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = own.lang AND len(longer.words) > len(own.words)
      AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
      AND 100 * longer.a >= 80 * own.a
  )
),
scored AS (
  SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r,
         (2000000 * cuts.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
  FROM cuts
  JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
  JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
