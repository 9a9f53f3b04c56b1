SELECT DISTINCT seq, value, 1 AS one FROM line_stream
