-- The broker payloads that are JSON objects.
SELECT row_id, batch_id, asset ->> 'symbol' AS symbol, asset ->> 'name' AS name,
       asset ->> 'exchange' AS exchange, asset ->> 'status' AS status
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS asset FROM broker_assets)
WHERE json_type(asset) = 'OBJECT'
