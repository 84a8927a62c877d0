SELECT * FROM {{ dumped }}
