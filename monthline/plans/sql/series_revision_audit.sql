WITH per_response AS (
  SELECT series_id, period_date, response_id, max(fetched_at) AS fetched_at, max(value) AS value, min(value) AS low
  FROM usable_obs GROUP BY 1, 2, 3
)
SELECT series_id, period_date, CAST(count(*) AS BIGINT) AS n_responses,
       arg_min(value, (fetched_at, response_id)) AS first_value,
       arg_max(value, (fetched_at, response_id)) AS latest_value,
       min(low) AS min_value, max(value) AS max_value, min(low) <> max(value) AS revised
FROM per_response GROUP BY 1, 2
