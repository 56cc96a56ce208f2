"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from placebook.llm.queries import SITE_RULES
from placebook.llm.urls import DEFAULT_VOCABULARY

_RULE_VALUES_SQL = ", ".join(
    f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in SITE_RULES
)
_TERM_VALUES_SQL = ", ".join(
    [f"('{term}', NULL)" for term in DEFAULT_VOCABULARY.strict]
    + [f"('{term}', {weight})" for term, weight in DEFAULT_VOCABULARY.soft.items()]
)
# Matches multi-word terms in a normalized URL whose hyphens have been doubled.
_PHRASE_PATTERN = "|".join(
    term.replace("-", "--")
    for term in [*DEFAULT_VOCABULARY.strict, *DEFAULT_VOCABULARY.soft]
    if "-" in term
)

URL_VERDICTS = rf"""
    WITH rules (verdict, host, path) AS (VALUES {_RULE_VALUES_SQL}),
    terms (term, weight) AS (VALUES {_TERM_VALUES_SQL}),
    rests AS (
        SELECT page_id, url,
            if(contains(url, '://'), url[strpos(url, '://') + 3:], '')
                .split_part('#', 1).split_part('?', 1) AS rest
        FROM pages),
    parts AS (
        SELECT page_id,
            translate(split_part(rest, '/', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            rest[length(split_part(rest, '/', 1)) + 1:] AS path,
            regexp_replace('-' || lower(url_decode(url)) || '-', '\d*[^\pL\d]\PL*', '-', 'g')
                AS words,
            regexp_replace(replace(words, '-', '--'), '-({_PHRASE_PATTERN})-', '', 'g') AS other_words
        FROM rests),
    ruled AS (
        SELECT *,
            (SELECT arg_max({{name: r.host || r.path, verdict: verdict}}, length(r.host || r.path))
             FROM rules r
             WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host))
                AND starts_with(p.path, r.path)) AS best
        FROM parts p),
    findings AS (
        SELECT page_id, host, path, best,
            coalesce(list(term ORDER BY term) FILTER (term NOT NULL AND weight IS NULL), [])
                AS strict_terms,
            coalesce(list(term ORDER BY term) FILTER (weight NOT NULL), []) AS soft_terms,
            coalesce(sum(weight), 0)::DOUBLE AS soft_weight
        FROM ruled LEFT JOIN terms ON best IS NULL
            AND contains(if(weight IS NULL OR '-' IN term, words, other_words), '-' || term || '-')
        GROUP BY page_id, host, path, best)
    SELECT page_id, host, path, best.name AS rule,
        coalesce(best.verdict, if(len(strict_terms) > 0
            OR soft_weight >= {DEFAULT_VOCABULARY.limit}, 'block', 'allow')) AS verdict,
        strict_terms, soft_terms, soft_weight
    FROM findings
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 10
"""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang,
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                .regexp_split_to_array('[.,;:!?\x0A-\x0D]').unnest()
                .regexp_extract_all('[^\x20\x09]+') AS words
        FROM documents),
    counts AS (
        SELECT lang, words, count(*) AS f
        FROM (
            SELECT lang,
                unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
            FROM pieces, (VALUES (1), (2), (3)) sizes (size))
        GROUP BY ALL),
    candidates AS (FROM counts WHERE len(words) > 1 AND f >= 10),
    inside AS (
        SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f
        FROM candidates WHERE len(words) = 3),
    cuts AS (
        SELECT *, unnest(range(1, len(words))) AS cut
        FROM candidates c
        WHERE NOT EXISTS (
            FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f)),
    weakest AS (
        SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r,
            (1000000::HUGEINT * c.f * c.f // (x.f::HUGEINT * y.f))::BIGINT AS score
        FROM cuts c
        JOIN counts x ON x.lang = c.lang AND x.words = c.words[:cut]
        JOIN counts y ON y.lang = c.lang AND y.words = c.words[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1),
    sizes AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest JOIN sizes USING (lang) QUALIFY rank <= 2000
"""

_NEAREST_CENTROIDS = """
    SELECT vec_id, vector, cluster,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])
            ::BIGINT AS distance
    FROM vectors, centroids_{step}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
"""
_CENTROID_UPDATE_CTES = ",".join(f"""
    centroids_{step + 1} AS MATERIALIZED (
        WITH components AS (
            SELECT cluster, unnest(range(64)) AS place, unnest(vector) AS x
            FROM ({_NEAREST_CENTROIDS.format(step=step)})),
        means AS (
            SELECT cluster, place, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*)
                AS x
            FROM components GROUP BY cluster, place),
        moved AS (SELECT cluster, list(x::BIGINT ORDER BY place) AS mean FROM means GROUP BY ALL)
        SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids_{step} LEFT JOIN moved USING (cluster))""" for step in range(10))

EMBEDDING_CLUSTERS = f"""
    WITH vectors AS MATERIALIZED (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    centroids_0 AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster,
            vector AS centroid
        FROM vectors QUALIFY cluster < 8),
    {_CENTROID_UPDATE_CTES}
    SELECT vec_id, cluster, distance,
        (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
        (sum(distance) OVER ())::BIGINT AS inertia,
        sha256(array_to_string(centroid, ',')) AS centroid_sha256
    FROM ({_NEAREST_CENTROIDS.format(step=10)}) JOIN centroids_10 USING (cluster)
"""
