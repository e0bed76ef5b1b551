SELECT * EXCLUDE (body, document, entries), body AS rejected_body
FROM ${deciding_responses}
WHERE outcome <> 'ok'
