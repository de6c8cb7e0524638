SELECT * FROM built UNION ALL SELECT 'total', sum(rows) FROM built
