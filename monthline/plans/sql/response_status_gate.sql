SELECT response_id, reason IS NULL AS accepted, reason, status FROM gate
