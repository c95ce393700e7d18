"""Reference DuckDB SQL defining the expected results of corpus queries, over views named after the tables."""

SOURCE_AUDIT = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ), terms AS (
        SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM docs
    ), kept AS (
        SELECT lang, term, count(*) AS lang_count FROM terms GROUP BY ALL HAVING count(DISTINCT number) >= 10
    ), counts AS (SELECT lang, source, term, count(*) AS own_count FROM terms GROUP BY ALL
    ), sources AS (SELECT DISTINCT lang, source FROM docs
    ), shares AS (
        SELECT lang, source, term, own_count,
               1 + 1000000000::HUGEINT * (coalesce(own_count, 0) + 2) // sum(coalesce(own_count, 0) + 2) OVER own AS p,
               1 + 1000000000::HUGEINT * (lang_count + 2) // sum(lang_count + 2) OVER own AS q
        FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
        WINDOW own AS (PARTITION BY lang, source)
    ), sums AS (
        SELECT lang, one.source, other.source AS item,
               sum((one.p - other.p) * (one.p - other.p) // (one.p + other.p)) AS value
        FROM shares AS one JOIN shares AS other USING (lang, term) GROUP BY ALL
    ), items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN sums USING (lang, source, item)
        WHERE source <> item
        UNION ALL
        SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
        FROM shares WHERE own_count > 0 AND p > q
    )
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM items
    QUALIFY part = 'pair' OR rank <= 10
"""
