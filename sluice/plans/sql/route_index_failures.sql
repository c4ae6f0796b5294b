SELECT ack_id, batch_id, doc_id, attempt,
       CASE WHEN status IN (200, 201) THEN 'ok'
            WHEN coalesce(error_type = 'queue_full' OR status = 429, false) AND attempt <= 3 THEN 'retry'
            WHEN coalesce(error_type = 'queue_full' OR status = 429, false) THEN 'dead_letter'
            WHEN coalesce(error_type = 'mapper_parsing' OR status = 400, false) THEN 'drop'
            ELSE 'fatal' END AS route
FROM index_acks
