-- Every item or row in the deciding response of an 'ok' request.
SELECT kind, channel_id, data_date, request_key,
       generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS e
FROM ${deciding_responses}
WHERE outcome = 'ok'
