WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
known AS (
  SELECT 'group' AS kind, lower(ExtID) AS id FROM groups_ext WHERE ExtID IS NOT NULL AND ExtID <> ''
  UNION SELECT 'zone', lower(ExtZoneID) FROM zones WHERE ExtZoneID IS NOT NULL AND ExtZoneID <> '')
SELECT request_id, permission_kind, permission_id FROM r
WHERE lower(op) IN ('grant', 'revoke') AND permission_kind IN ('group', 'zone')
  AND (permission_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = r.permission_kind AND k.id = lower(r.permission_id)))
