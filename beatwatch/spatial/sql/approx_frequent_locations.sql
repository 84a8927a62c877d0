SELECT latitude, longitude, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM {{ kept }}
GROUP BY latitude, longitude
QUALIFY estimated_count * 1000 >= total_rows
