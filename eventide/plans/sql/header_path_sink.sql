WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT headers['host'] AS host, replace(replace(body, chr(10), ' '), chr(13), ' ') AS body FROM e
