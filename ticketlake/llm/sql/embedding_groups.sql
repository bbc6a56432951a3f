WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda part: coalesce(isfinite(part), false)))
      AND list_bool_or(list_transform(embedding, lambda part: part != 0))
),
links AS (
    SELECT a.vec_id, b.vec_id AS partner
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT partner, root FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, min(root) = vec_id AS kept
FROM reached
GROUP BY vec_id
