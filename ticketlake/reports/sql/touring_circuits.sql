WITH RECURSIVE shows AS MATERIALIZED (
    SELECT DISTINCT artist, location_name FROM clean_events WHERE artist <> '' AND location_name <> ''
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.location_name AS here, b.location_name AS there FROM shows AS a JOIN shows AS b USING (artist)
), reachable AS (
    SELECT here AS location_name, there FROM neighbours
    UNION
    SELECT location_name, neighbours.there FROM reachable JOIN neighbours ON neighbours.here = reachable.there
), placed AS (
    SELECT location_name, min(there) AS circuit FROM reachable GROUP BY location_name
)
SELECT *
FROM placed
JOIN (
    SELECT circuit, count(DISTINCT location_name) AS circuit_locations, count(DISTINCT artist) AS circuit_artists
    FROM placed JOIN shows USING (location_name) GROUP BY circuit
) USING (circuit)
