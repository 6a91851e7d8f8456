WITH p AS (SELECT DISTINCT ON (ExternalId) *, Name.Convention AS conv, PrimaryContract.Department.ExternalId AS dept,
        PrimaryContract.Title.Name AS job, Contact.Business.Phone.Fixed AS phone,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM persons),
x AS (SELECT *, nullif(substring(trim(CASE
         WHEN partner <> '' AND conv = 'P' THEN partner
         WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
         WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth
         ELSE birth END), 1, 64), '') AS surname FROM p),
a AS (SELECT lower(u.Dummy2) AS k, count(*) AS n, min(e.ExtID) AS ext
      FROM users u JOIN users_ext e ON u.id_user = e.id_user WHERE u.Dummy2 <> '' GROUP BY 1),
s AS (SELECT lower(ExtID) AS sk, count(*) AS sn, min(Action) AS Action, min(AntipassbackEnabled) AS ape, min(Dummy1) AS d1, min(Dummy2) AS d2,
             min(Dummy3) AS d3, min(Dummy4) AS d4, min(FirstName) AS fn, min(LastName) AS ln, min(PhoneNumber) AS ph, min(Title) AS ti
      FROM staging GROUP BY 1),
r AS (SELECT x.*, coalesce(n, 0) AS n, CASE WHEN n = 1 THEN coalesce(nullif(ext, ''), ExternalId) WHEN n IS NULL THEN ExternalId END AS ref
      FROM x LEFT JOIN a ON lower(ExternalId) = k AND ExternalId <> ''),
d AS (SELECT r.*, s.*, CASE WHEN n > 1 THEN 'MultipleFound' WHEN sk IS NOT NULL AND n = 1 THEN 'Correlate'
                            WHEN sk IS NOT NULL THEN 'Create-Update' ELSE 'Create' END AS decision
      FROM r LEFT JOIN s ON lower(ref) = sk),
k AS (SELECT lower(ref) AS k FROM d WHERE decision LIKE 'Create%' GROUP BY 1 HAVING count(*) > 1),
e AS (SELECT *, decision = 'MultipleFound' OR decision LIKE 'Create%' AND (lower(ref) IN (SELECT k FROM k)
        OR coalesce(length(ref) > 32 OR length(ExternalId) > 10, false) OR coalesce(length(Name.NickName) > 40, false)
        OR coalesce(length(surname) > 50, false) OR coalesce(length(phone) > 50, false) OR coalesce(length(dept) > 40, false)
        OR coalesce(length(job) > 40, false)) AS failed FROM d),
-- Only accounts that were there before can differ; created ones hold the mapped values.
c AS (SELECT *, [{'c': 'Action', 'o': Action::VARCHAR, 'n': '3', 'cap': 9}, {'c': 'AntipassbackEnabled', 'o': ape::VARCHAR, 'n': 'false', 'cap': 9},
        {'c': 'Dummy1', 'o': d1, 'n': 'IAM-SYNC', 'cap': 40}, {'c': 'Dummy2', 'o': d2, 'n': ExternalId, 'cap': 40},
        {'c': 'Dummy3', 'o': d3, 'n': dept, 'cap': 40}, {'c': 'FirstName', 'o': fn, 'n': Name.NickName, 'cap': 40},
        {'c': 'LastName', 'o': ln, 'n': surname, 'cap': 50}, {'c': 'Title', 'o': ti, 'n': ExternalId, 'cap': 10}] AS pairs FROM e),
f AS (SELECT *, CASE WHEN decision = 'Correlate' THEN list_filter(pairs, lambda x:
        lower(coalesce(nullif(x.o, 'NULL'), '')) <> lower(coalesce(nullif(x.n, 'NULL'), ''))) ELSE [] END AS diffs FROM c),
g AS (SELECT *, decision = 'Correlate' AND (sn > 1 OR len(list_filter(diffs, lambda x: length(x.n) > x.cap)) > 0) AS refused FROM f)
SELECT ExternalId, ref AS account_ref, decision AS create_decision, failed OR refused AS is_error,
       CASE WHEN failed THEN NULL WHEN refused THEN 'Error' WHEN len(diffs) = 0 THEN 'Skip' ELSE 'Update' END AS update_decision,
       CASE WHEN failed THEN NULL WHEN refused THEN [] ELSE list_sort(list_transform(diffs, lambda x: x.c)) END AS changed_columns,
       CASE WHEN failed THEN NULL WHEN decision <> 'Correlate' THEN nullif(nullif(dept, ''), 'NULL')
            WHEN NOT refused AND list_contains(list_transform(diffs, lambda x: x.c), 'Dummy3') THEN nullif(nullif(dept, ''), 'NULL')
            ELSE nullif(nullif(d3, ''), 'NULL') END AS Dummy3,
       CASE WHEN failed THEN NULL ELSE nullif(nullif(CASE WHEN decision = 'Correlate' THEN d4 ELSE job END, ''), 'NULL') END AS Dummy4,
       CASE WHEN failed THEN NULL ELSE nullif(nullif(CASE WHEN decision = 'Correlate' THEN ph ELSE phone END, ''), 'NULL') END AS PhoneNumber
FROM g
