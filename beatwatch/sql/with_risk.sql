-- Flagged rows with their frequencies and their risk in thousandths.
SELECT *,
       if(district IS NULL, 0, count(*) OVER (PARTITION BY district)) AS district_crime_count,
       if(community_area IS NULL, 0, count(*) OVER (PARTITION BY community_area))
           AS community_crime_count,
       500 * severity_score + 1000 * high_risk_time + district_crime_count + community_crime_count
           AS risk_points
FROM $input
