SELECT DISTINCT ON (ticker) * EXCLUDE (updated_at, start_ms)
FROM stored_moves
ORDER BY ticker, start_ms DESC
