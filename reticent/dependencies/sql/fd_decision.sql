-- uses: request_closures
SELECT request_id,
       if(len(secrets) > 0, 'reject', 'accept') AS decision,
       coalesce(array_to_string([s FOR s IN secrets IF list_contains(asked, s)], ','), '')
           AS asked_sensitive,
       coalesce(array_to_string([s FOR s IN secrets IF NOT list_contains(asked, s)], ','), '')
           AS inferred_sensitive
FROM request_closures
