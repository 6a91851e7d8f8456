WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests
           WHERE lower(op) IN ('grant', 'revoke') AND permission_kind IN ('group', 'zone')),
s AS (SELECT lower(ExtID) AS k, count(*) AS n, min(ExtAccessLevelIDList) AS g, min(ExtZoneIDList) AS z FROM staging GROUP BY 1)
SELECT r.request_id,
       coalesce(list_contains(list_transform(list_filter(list_transform(
           coalesce(string_split(CASE WHEN r.permission_kind = 'group' THEN s.g ELSE s.z END, ','), []),
           lambda x: trim(x)), lambda x: x <> ''), lambda x: lower(x)), lower(r.permission_id)), false) AS held
FROM r JOIN s ON lower(r.account_ref) = s.k WHERE s.n = 1
