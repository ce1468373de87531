"""DuckDB reference implementations of the ``queries`` expressible in SQL, written for clarity over speed."""

_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_WHITESPACE_WORDS_SQL = (
    r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
)
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWER_ASCII('text')}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
    WITH rules(rule_host, rule_path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    places AS (
        SELECT page_id, {_LOWER_ASCII("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(range(if(words = [], 0, greatest(len(words) - 2, 1))),
                                                    lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS shingles
        FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL(_LOWER_ASCII("text"))} AS words FROM documents)),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, len(shingles) AS n_shingles,
           (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets"""

TEXT_STATISTICS = f"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WHITESPACE_WORDS_SQL("text")} AS words,
               list_filter(string_split(whole, chr(10)), lambda line: {_WHITESPACE_WORDS_SQL("line")} <> []) AS lines
        FROM documents),
    repeated AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, unnest(range(len(words) - 4)) AS start,
                     unnest(list_transform(range(len(words) - 4), lambda i: words[i + 1:i + 5])) AS five FROM worded)
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
    WITH corpus AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id, size,
               unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
        FROM (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark) WHERE size > 0),
    passages AS (
        SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
               unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
        FROM corpus, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
              FROM passages JOIN windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(items, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, n IS NOT NULL AS contaminated
    FROM corpus LEFT JOIN hits USING (doc_id)"""

REPEATED_BYTES = """
    WITH strings AS (
        SELECT doc_id, start, substr(hex(text), 2 * start + 1, 400) AS digits
        FROM (SELECT doc_id, text, unnest(range(strlen(text) - 199)) AS start FROM documents)),
    repeats AS (SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY digits) > 1),
    steps AS (
        SELECT doc_id, start - lag(start, 1, -201) OVER (PARTITION BY doc_id ORDER BY start) AS step FROM repeats),
    totals AS (
        SELECT doc_id, sum(least(step, 200)) AS removed, count_if(step > 200) AS spans FROM steps GROUP BY doc_id)
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes, coalesce(removed, 0)::BIGINT AS n_removed,
           coalesce(spans, 0)::BIGINT AS n_spans
    FROM documents LEFT JOIN totals USING (doc_id)"""

BENCHMARK_SEARCH = f"""
    WITH corpus AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS terms, len(terms) AS n FROM documents WHERE n > 0),
    whole AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM corpus),
    postings AS (
        SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, n, unnest(terms) AS term FROM corpus) GROUP BY doc_id, n, term),
    parts AS (
        SELECT item_id, doc_id, tf, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
               50 + 50 * n * n_documents // n_terms AS damping
        FROM (SELECT DISTINCT item_id, unnest({_NORMALIZED_WORDS_SQL}) AS term FROM benchmark)
        JOIN postings USING (term), whole),
    scores AS (
        SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * damping)))::BIGINT AS score
        FROM parts GROUP BY item_id, doc_id HAVING score > 0)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores QUALIFY rank <= 50"""

EMBEDDING_DEVIATIONS = """
    WITH gridded AS (
        SELECT vec_id, list_transform(embedding, lambda entry: floor(64 * entry::DOUBLE)::BIGINT + 1000000) AS x
        FROM embeddings WHERE len(list_filter(embedding, lambda entry: isfinite(entry))) = len(embedding)),
    entries AS (
        SELECT x, generate_subscripts(x, 1) AS dimension, unnest(x) AS entry FROM (SELECT DISTINCT x FROM gridded)),
    totals AS (SELECT dimension, count(*) AS n, sum(entry) AS total FROM entries GROUP BY dimension)
    SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
    FROM gridded JOIN entries USING (x) JOIN totals USING (dimension) GROUP BY vec_id, n"""
