"""Independent DuckDB reference queries for validating some corpus reports, run on views named after the tables."""

MINHASH_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own
    ) AS shingle
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_NEAREST_CENTROID_SQL = """
    SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
        FROM components JOIN {books} USING (part, place)
        GROUP BY ALL
    )
    GROUP BY ALL
"""
_UPDATE_CENTROIDS_SQL = """
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM {books} LEFT JOIN (FROM components JOIN ({nearest}) USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, y
""".replace("{nearest}", _NEAREST_CENTROID_SQL)

VECTOR_CODE_REPORT_SQL = f"""
WITH usable AS (
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
), components AS (
    SELECT vec_id, (place - 1) // width AS part, place, floor(256 * c::DOUBLE)::BIGINT AS x
    FROM (
        SELECT vec_id, len(embedding) // 16 AS width, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS c
        FROM usable
    )
), untrained AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y FROM components QUALIFY entry < 64
),
moved_once AS ({_UPDATE_CENTROIDS_SQL.format(books="untrained")}),
trained AS ({_UPDATE_CENTROIDS_SQL.format(books="moved_once")}),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_NEAREST_CENTROID_SQL.format(books="trained")})
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM trained) AS codebooks_sha256
FROM coded JOIN usable USING (vec_id)
"""
