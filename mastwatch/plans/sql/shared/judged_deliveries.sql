SELECT *, CASE WHEN status = 'parsed' THEN $first_fault ELSE status END AS reject_reason
FROM ($parsed_deliveries)
