WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
SELECT CAST(received_at AS DATE) AS dt, agent, received_at, headers['host'] AS host,
       headers['type'] AS type, headers['state'] AS state, body FROM e
