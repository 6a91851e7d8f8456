WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE lower(op) = 'update'),
v AS (SELECT *, CASE WHEN op IS NULL OR lower(op) NOT IN ('create', 'update', 'enable', 'disable', 'delete', 'grant', 'revoke') THEN 'UnknownOperation'
       WHEN lower(op) IN ('disable', 'delete', 'revoke') AND lower(origin) = 'reconciliation' THEN 'ReconciliationNotAllowed'
       WHEN lower(op) <> 'create' AND (account_ref IS NULL OR account_ref = '') THEN 'NoAccountReference'
       WHEN lower(op) = 'create' AND (person_id IS NULL OR person_id = '') THEN 'NoCorrelationValue'
       WHEN lower(op) IN ('grant', 'revoke') AND (permission_kind IS NULL OR permission_kind NOT IN ('group', 'zone')
            OR permission_id IS NULL OR permission_id = '') THEN 'NoPermission' END AS invalid FROM r),
p0 AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
px AS (SELECT *, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p0),
pd AS (SELECT ExternalId AS pid, Name.NickName AS d_first, nullif(substring(trim(CASE
         WHEN partner <> '' AND conv = 'P' THEN partner
         WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
         WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth
         ELSE birth END), 1, 64), '') AS d_last, Contact.Business.Phone.Fixed AS d_phone FROM px),
s AS (SELECT lower(ExtID) AS k, count(*) AS n, min(Action) AS Action, min(AntipassbackEnabled) AS AntipassbackEnabled,
             min(Dummy1) AS Dummy1, min(Dummy2) AS Dummy2, min(FirstName) AS FirstName, min(LastName) AS LastName,
             min(PhoneNumber) AS PhoneNumber, min(Title) AS Title FROM staging GROUP BY 1),
j AS (SELECT v.request_id, v.account_ref, v.invalid, pd.pid, coalesce(s.n, 0) AS n,
        [{'column_name': 'Action', 'previous': CAST(s.Action AS VARCHAR), 'desired': '3', 'cap': NULL},
         {'column_name': 'AntipassbackEnabled', 'previous': CASE WHEN s.AntipassbackEnabled THEN '1' WHEN NOT s.AntipassbackEnabled THEN '0' END, 'desired': '0', 'cap': NULL},
         {'column_name': 'Dummy1', 'previous': s.Dummy1, 'desired': 'IAM-SYNC', 'cap': 40},
         {'column_name': 'Dummy2', 'previous': s.Dummy2, 'desired': pd.pid, 'cap': 40},
         {'column_name': 'FirstName', 'previous': s.FirstName, 'desired': pd.d_first, 'cap': 40},
         {'column_name': 'LastName', 'previous': s.LastName, 'desired': pd.d_last, 'cap': 50},
         {'column_name': 'PhoneNumber', 'previous': s.PhoneNumber, 'desired': pd.d_phone, 'cap': 50},
         {'column_name': 'Title', 'previous': s.Title, 'desired': pd.pid, 'cap': 10}] AS pairs
      FROM v LEFT JOIN pd ON v.person_id = pd.pid LEFT JOIN s ON lower(v.account_ref) = s.k),
c AS (SELECT *, list_filter(pairs, lambda x:
        lower(coalesce(CASE WHEN x.previous = 'NULL' THEN '' ELSE x.previous END, ''))
        <> lower(coalesce(CASE WHEN x.desired = 'NULL' THEN '' ELSE x.desired END, ''))) AS diffs FROM j),
t AS (SELECT lower(e.ExtID) AS tk, count(*) AS tn FROM users u JOIN users_ext e ON u.id_user = e.id_user GROUP BY 1),
e AS (SELECT *, CASE WHEN invalid IS NOT NULL THEN invalid WHEN pid IS NULL THEN 'PersonNotFound'
                     WHEN n > 1 OR (n = 0 AND tn > 1) THEN 'MultipleFound'
                     WHEN n = 0 AND length(account_ref) > 32 THEN 'ValueTooLong'
                     WHEN len(list_filter(CASE WHEN n = 0 THEN pairs ELSE diffs END, lambda x: length(x.desired) > x.cap)) > 0
                     THEN 'ValueTooLong' END AS reason
      FROM c LEFT JOIN t ON lower(account_ref) = tk),
d AS (SELECT *, CASE WHEN reason IS NOT NULL THEN 'Error' WHEN n = 0 THEN 'Backfill'
                     WHEN len(diffs) = 0 THEN 'Skip' ELSE 'Update' END AS decision FROM e),
u AS (SELECT request_id, account_ref, unnest(diffs) AS x FROM d WHERE decision = 'Update')
SELECT request_id, account_ref, x.column_name AS column_name, x.previous AS previous, x.desired AS desired FROM u
