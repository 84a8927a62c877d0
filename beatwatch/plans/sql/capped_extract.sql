SELECT * FROM {{ recent_located }} ORDER BY date NULLS LAST, id LIMIT 50000
