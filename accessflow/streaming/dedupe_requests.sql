SELECT DISTINCT ON (request_id) request_id, seq, ts, op, person_id, account_ref, permission_kind, permission_id, origin, dry_run
FROM requests
