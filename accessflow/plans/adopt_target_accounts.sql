WITH p AS (SELECT DISTINCT ON (ExternalId) *, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM persons),
a AS (SELECT lower(Dummy2) AS k, count(*) AS n, min(u.id_user) AS id_user, min(ExtID) AS ExtID, min(dtActivation) AS act,
             min(dtExpiration) AS exp, min(MobileAppType) AS app
      FROM users u JOIN users_ext e ON u.id_user = e.id_user WHERE Dummy2 <> '' GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT p.*, a.* FROM p JOIN a ON lower(ExternalId) = k
      WHERE ExtID <> '' AND lower(ExtID) NOT IN (SELECT lower(ExtID) FROM staging WHERE ExtID IS NOT NULL)),
g AS (SELECT id_user, string_agg(DISTINCT ExtID, ',' ORDER BY ExtID) AS groups FROM users_groups JOIN groups_ext USING (id_group)
      WHERE ManagedByDBSync AND ExtID <> '' GROUP BY 1),
z AS (SELECT id_user, string_agg(DISTINCT ExtZoneID, ',' ORDER BY ExtZoneID) AS zones FROM users_zones JOIN zones USING (id_zone)
      WHERE ManagedByDBSync AND ExtZoneID <> '' GROUP BY 1)
SELECT ExternalId, ExtID, coalesce(act, TIMESTAMP '2099-12-01') AS dtActivation,
       nullif(exp, TIMESTAMP '2000-01-01') AS dtExpiration, CAST(greatest(app - 1, 0) AS INT) AS MobileAppType,
       groups AS ExtAccessLevelIDList, zones AS ExtZoneIDList,
       length(ExtID) <= 32 AND length(ExternalId) <= 10 AND coalesce(length(Name.NickName) <= 40, true)
         AND length(trim(CASE WHEN partner <> '' AND conv = 'P' THEN partner WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
                              WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth ELSE birth END)) <= 50
         AND coalesce(length(Contact.Business.Phone.Fixed) <= 50, true)
         AND coalesce(length(groups) <= 1024, true) AND coalesce(length(zones) <= 1024, true)
         AND count(*) OVER (PARTITION BY lower(ExtID)) = 1 AS valid
FROM r LEFT JOIN g USING (id_user) LEFT JOIN z USING (id_user)
