WITH RECURSIVE places AS MATERIALIZED (
    SELECT *, lower(place) AS text, length(lower(place)) AS letters
    FROM (SELECT place, count(*) AS row_count FROM (SELECT clean_name(place) AS place FROM pooled_bronze) GROUP BY place)
    WHERE place <> ''
), links AS MATERIALIZED (
    -- DuckDB's edit distance counts bytes, so the texts are compared from their first differing code point on.
    SELECT unnest([shorter, longer]) AS here, unnest([longer, shorter]) AS there
    FROM (
        SELECT a.place AS shorter, b.place AS longer, a.text AS short_text, b.text AS long_text,
               b.letters - a.letters AS extra,
               coalesce(list_filter(range(1, b.letters + 1), lambda i: a.text[i] <> b.text[i])[1], 1) AS differing
        FROM places AS a JOIN places AS b ON b.letters BETWEEN a.letters AND a.letters + 1
    )
    WHERE short_text[differing + 1 - extra:] = long_text[differing + 1:]
), reachable AS (
    SELECT here AS place, there FROM links
    UNION
    SELECT place, links.there FROM reachable JOIN links ON links.here = reachable.there
)
SELECT own.place, own.row_count, first(other.place ORDER BY other.row_count DESC, other.place) AS usual_place,
       count(DISTINCT other.place) AS cluster_size
FROM reachable JOIN places AS own USING (place) JOIN places AS other ON other.place = reachable.there
GROUP BY own.place, own.row_count
