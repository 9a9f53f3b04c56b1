SELECT DISTINCT seq, arrived_at, source, value FROM line_stream
