SELECT CAST(count(*) FILTER (WHERE "offset" IS NOT NULL) AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE "offset" IS NULL) AS BIGINT) AS fail
FROM delivery_receipts
