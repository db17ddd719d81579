SELECT DISTINCT failure_id,
       'errors:' || coalesce(host_name, 'unknown') || ':'
           || strftime(failed_at, '%a %b %d %H-%M-%S UTC %Y') AS error_key,
       CAST(failed_at AS DATE) AS log_date,
       'Error: ' || replace(
           if(tuple_text <> '', 'Tuple(' || tuple_text || ');', '') || ' '
               || if(note_text <> '', 'Message(' || note_text || ');', '') || ' '
               || if(exception_text <> '', 'Exception(' || exception_text || ');', ''),
           ');', ');' || chr(13) || chr(10)) AS log_text
FROM failures
