"""Brute-force DuckDB reference SQL that defines the expected results of the exact queries."""

_WORDS = r"coalesce(regexp_extract_all({}, '[^\x20\x09-\x0D]+'), [])"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components. Requires the CTEs ``items(id)`` and ``links(id, other)``, with each edge in both directions.
_CLASSES = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id AS id, {_WORDS.format(_LOWERED)} AS words FROM documents),
words AS (SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 0
),
items AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
sharing AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id GROUP BY ALL
),
links AS (
    SELECT sharing.id, other FROM sharing JOIN items a ON a.id = sharing.id JOIN items b ON b.id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),{_CLASSES}
SELECT id AS doc_id, size AS n_shingles, component_id FROM items JOIN classes USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS (
    SELECT * FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.93
),{_CLASSES}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes"""


def _assignment_cte(step: int) -> str:
    return f"""
assigned{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance FROM points JOIN centroids{step} USING (axis)
    GROUP BY vec_id, cluster QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _centroid_update_cte(step: int) -> str:
    return f"""
centroids{step + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(floor(mean)::BIGINT, c) AS c FROM centroids{step} LEFT JOIN (
        SELECT cluster, axis, sum(x) / count(*) AS mean FROM points JOIN assigned{step} USING (vec_id) GROUP BY ALL
    ) USING (cluster, axis)
)"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
points AS MATERIALIZED (SELECT vec_id, unnest(range(64)) AS axis, floor(64 * unnest(v))::BIGINT AS x FROM kept),
seeds AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster FROM kept),
centroids0 AS (SELECT cluster, axis, x AS c FROM points JOIN seeds USING (vec_id) WHERE cluster < 16),
{",".join(f"{_assignment_cte(step)},{_centroid_update_cte(step)}" for step in range(3))},{_assignment_cte(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned3 JOIN (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids3 GROUP BY ALL
) USING (cluster)"""
