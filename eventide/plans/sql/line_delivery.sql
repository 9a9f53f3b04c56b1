SELECT DISTINCT seq, value FROM line_stream
