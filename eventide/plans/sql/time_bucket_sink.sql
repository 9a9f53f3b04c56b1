WITH e AS (SELECT agent, received_at, headers, utf8_repair(body) AS body FROM agent_events)
, b AS (SELECT make_timestamp((epoch_us(received_at) // 600000000) * 600000000) AS t, body FROM e)
SELECT strftime(t, '%y-%m-%d') AS day, strftime(t, '%H%M') AS hm, strftime(t, '%S') AS ss,
       replace(replace(body, chr(10), ' '), chr(13), ' ') AS body FROM b
