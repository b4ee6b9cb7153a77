"""Brute-force reference implementations of selected queries in DuckDB SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM lines
), pairs AS (
    SELECT doc_id, number AS opening, lead(number) OVER onward AS closing,
           line, lead(line) OVER onward AS next_line
    FROM trimmed WHERE line <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT doc_id, opening, opening AS closing FROM pairs
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, opening) > 1
    UNION ALL
    SELECT doc_id, opening, closing FROM pairs WHERE closing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, opening) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(opening, closing))::INTEGER AS number
    FROM repeats
), runs AS (
    SELECT doc_id, {'first': min(number), 'last': max(number)} AS run, count(*) AS size
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island
        FROM removed
    )
    GROUP BY doc_id, island
), losses AS (
    SELECT doc_id, list(run ORDER BY run) AS runs, sum(size)::BIGINT AS size FROM runs GROUP BY ALL
), rests AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number) GROUP BY ALL
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(runs, []) AS removed_runs, coalesce(size, 0) AS n_removed_lines
FROM documents LEFT JOIN rests USING (doc_id) LEFT JOIN losses USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""
