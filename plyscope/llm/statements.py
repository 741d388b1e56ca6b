"""DuckDB SQL reference implementations of selected queries. The tests check each query's output against its SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (
    SELECT item, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM items WHERE n > 0
),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM words JOIN (SELECT DISTINCT n FROM items WHERE n > 0) ON len(w) >= n
),
hits AS (SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM passages JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

SOURCE_MIX_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WHITESPACE_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
-- The words per unit of weight if exactly the sources that fill up before this one are full.
levels AS (
    SELECT (2e0 * sum(source_size) OVER open - 0.5e0 * sum(source_size) OVER ()) / sum(weight) OVER open AS level
    FROM sources WINDOW open AS (ORDER BY source_size / weight DESC)
),
targets AS (SELECT *, least(2e0 * source_size, weight * (SELECT max(level) FROM levels)) AS target FROM sources),
tossed AS (
    SELECT doc_id, size, source_size, target, coalesce(target / nullif(source_size, 0), 0) AS rate,
        ('0x' || md5('0:' || doc_id)[:13])::BIGINT / pow(16, 13) AS coin,
        floor(rate)::BIGINT + (coin < rate - floor(rate))::BIGINT AS copies
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies FROM tossed
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
kept AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM docs)
    GROUP BY ALL HAVING count(*) >= 30
),
uses AS (SELECT *, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM docs) GROUP BY ALL),
dense AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
            // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM dense
),
findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p))::BIGINT AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""

INFILL_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
        [('0x' || sha256('42:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
pieces AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm'
        END AS form,
        coalesce(array_to_string(tokens[1:a], ''), '') AS head,
        coalesce(array_to_string(tokens[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(tokens[b + 1:], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle) ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM pieces
"""
