"""Equivalent DuckDB queries for the corpus job results that can be expressed in SQL."""

import string

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * value::DOUBLE) FOR value IN embedding] AS integers
        FROM embeddings WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.integers, c.integers)::BIGINT AS score
        FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5
"""

URL_RULE_MATCHES = f"""
    WITH rules(host, path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
    parts AS (
        SELECT page_id,
               translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                         '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT p.*, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
    FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL
"""
