WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT agent, received_at, body FROM e WHERE utf8_java_digit_line(body)
