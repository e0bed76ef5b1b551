SELECT * EXCLUDE (body, document, entries) FROM ${deciding_responses}
