WITH y AS (
  SELECT response_id, min(CAST(year AS INTEGER)) AS first_year, max(CAST(year AS INTEGER)) AS last_year
  FROM observations WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY 1
)
SELECT g.response_id, g.start_year, g.end_year, y.first_year, y.last_year,
       y.last_year IS NULL OR y.last_year < least(g.end_year, year(g.fetched_at AT TIME ZONE 'UTC')) - 1 AS truncated
FROM gate g LEFT JOIN y USING (response_id)
WHERE g.reason IS NULL
