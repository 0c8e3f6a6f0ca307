SELECT response_id, CAST(series_index AS INTEGER) AS series_index, CAST(obs_index AS INTEGER) AS obs_index,
       series_id, year, period, value
FROM observations
