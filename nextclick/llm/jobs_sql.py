"""Equivalent DuckDB queries for the corpus jobs that can be expressed entirely in SQL."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT c.doc_id, other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 85 * (a.n + b.n - c.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

CONTAMINATION_REPORT = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS place,
        unnest([array_to_string(w[i:i + width - 1], ' ')
                FOR i IN range(1, len(w) - width + 2)]) AS s
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (s) WHERE i.is_item AND NOT d.is_item
), summed AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    summed.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN summed USING (id) WHERE NOT is_item
"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id)
        END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), sizes AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, count(*) AS a
    FROM (SELECT lang, unnest([array_to_string(w[i:i + width - 1], ' ')
                               FOR i IN range(1, len(w) - width + 2)]) AS phrase
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS width FROM pieces))
    GROUP BY lang, phrase HAVING count(*) >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(w)))::INTEGER AS cut FROM counts c
    WHERE NOT EXISTS (
        FROM counts longer WHERE longer.lang = c.lang AND len(longer.w) > len(c.w)
            AND longer.a >= c.a AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
), weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, n,
        ((1000 * c.a::HUGEINT * n) // (head.a::HUGEINT * tail.a))::BIGINT AS score, cut
    FROM cuts c JOIN sizes USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.w = c.w[:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.w = c.w[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM weakest QUALIFY rank <= 2000
"""
