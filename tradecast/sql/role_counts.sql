SELECT 'all' AS role, count(*) AS count FROM app_users
UNION ALL
SELECT l.role, count(u.id) FROM (VALUES ('admin'), ('trader'), ('supplier')) l(role)
LEFT JOIN app_users u ON u.role = l.role GROUP BY l.role
