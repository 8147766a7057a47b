-- uses: state_indicators, covered_census
FROM state_indicators JOIN (SELECT entidad, count(*) AS persons FROM covered_census GROUP BY ALL) USING (entidad)
