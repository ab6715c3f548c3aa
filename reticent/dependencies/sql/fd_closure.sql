-- uses: request_closures
SELECT request_id,
       coalesce(array_to_string(asked, ','), '') AS attributes,
       coalesce(array_to_string(known, ','), '') AS closure,
       (len(known) - len(asked))::INTEGER AS n_inferred
FROM request_closures
