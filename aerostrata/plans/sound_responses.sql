-- The distinct responses whose documents can be flattened into typed rows.
SELECT *
FROM $parsed_responses
WHERE response_id IN (
    SELECT response_id
    FROM $validate_landing_documents
    WHERE verdict IN ('ok', 'empty', 'bad_time', 'repeated_time')
)
