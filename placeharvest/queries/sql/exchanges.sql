-- The distinct responses without their bodies.
SELECT DISTINCT * EXCLUDE (body),
       coalesce(http_status IN (301, 302, 303, 307, 308) AND redirect_to <> '', false) AS redirects
FROM http_responses
