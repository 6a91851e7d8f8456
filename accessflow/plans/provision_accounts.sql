WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
a AS (SELECT u.id_user, u.Dummy2, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
m AS (SELECT p.ExternalId, count(a.id_user) AS match_count, min(a.ExtID) AS ext
      FROM p LEFT JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
      GROUP BY p.ExternalId),
r AS (SELECT *, CASE WHEN match_count = 1 THEN coalesce(nullif(ext, ''), ExternalId)
                     WHEN match_count = 0 THEN ExternalId END AS account_ref FROM m),
d AS (SELECT r.*, CASE WHEN match_count >= 2 THEN 'MultipleFound'
                       WHEN lower(account_ref) IN (SELECT lower(ExtID) FROM staging) AND match_count = 1 THEN 'Correlate'
                       WHEN lower(account_ref) IN (SELECT lower(ExtID) FROM staging) AND match_count = 0 THEN 'Create-Update'
                       ELSE 'Create' END AS decision FROM r),
x AS (SELECT ExternalId, Name.NickName AS first, Contact.Business.Phone.Fixed AS phone, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p),
w AS (SELECT d.*, decision LIKE 'Create%' AS writes, length(account_ref) > 32 OR length(ExternalId) > 10 OR length(first) > 40 OR length(phone) > 50
        OR length(trim(CASE WHEN partner <> '' AND conv = 'P' THEN partner WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
                            WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth ELSE birth END)) > 50 AS long
      FROM d JOIN x USING (ExternalId)),
k AS (SELECT lower(account_ref) AS k FROM w WHERE writes GROUP BY 1 HAVING count(*) > 1)
SELECT ExternalId, account_ref, match_count, decision,
       decision = 'MultipleFound' OR (writes AND (coalesce(long, false) OR lower(account_ref) IN (SELECT k FROM k))) AS is_error FROM w
