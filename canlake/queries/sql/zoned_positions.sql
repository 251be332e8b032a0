-- Builds on a relation named positions, and tests each against all edges.
WITH edges AS (
    SELECT tz, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b FROM tz_rings
), inside AS (
    SELECT latitude, longitude, tz
    FROM (SELECT DISTINCT latitude, longitude FROM positions WHERE isfinite(latitude) AND isfinite(longitude))
    JOIN edges ON least(a.lat, b.lat) <= latitude AND latitude < greatest(a.lat, b.lat)
    WHERE longitude < a.lon + (b.lon - a.lon) * (latitude - a.lat) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT p.*, tz
FROM positions p LEFT JOIN (SELECT latitude, longitude, min(tz) AS tz FROM inside GROUP BY ALL) USING (latitude, longitude)
