WITH a AS (SELECT u.*, e.ExtID, count(*) OVER (PARTITION BY u.id_user) AS same_user, count(*) OVER (PARTITION BY lower(e.ExtID)) AS same_ext,
                  coalesce((dtActivation IS NULL OR dtActivation <= TIMESTAMP '2025-01-15 12:00:00')
                    AND (dtExpiration = TIMESTAMP '2000-01-01' OR dtExpiration >= TIMESTAMP '2025-01-15 12:00:00'), false) AS enabled
           FROM users u JOIN users_ext e ON u.id_user = e.id_user),
o AS (SELECT ExternalId, a.*, count(*) OVER p AS n, bool_or(coalesce(ExtID, '') = '' OR same_user > 1 OR same_ext > 1) OVER p AS unclear,
             row_number() OVER (PARTITION BY ExternalId ORDER BY NOT enabled, lower(ExtID) IS DISTINCT FROM lower(ExternalId), id_user, ExtID) AS place
      FROM (SELECT DISTINCT ExternalId FROM persons) x JOIN a ON lower(ExternalId) = lower(Dummy2) AND Dummy2 <> ''
      WINDOW p AS (PARTITION BY ExternalId)),
g AS (SELECT ExternalId, string_agg(DISTINCT x.ExtID, ',' ORDER BY x.ExtID) AS groups FROM o JOIN users_groups USING (id_user)
      JOIN groups_ext x USING (id_group) WHERE (place = 1 OR enabled) AND x.ExtID <> '' GROUP BY 1),
z AS (SELECT ExternalId, string_agg(DISTINCT ExtZoneID, ',' ORDER BY ExtZoneID) AS zones FROM o JOIN users_zones USING (id_user)
      JOIN zones USING (id_zone) WHERE (place = 1 OR enabled) AND ExtZoneID <> '' GROUP BY 1),
d AS (SELECT *, CASE WHEN unclear OR coalesce(length(groups) > 1024, false) OR coalesce(length(zones) > 1024, false) THEN 'Manual'
                     WHEN place = 1 THEN 'Keep' ELSE 'Delete' END AS decision
      FROM o LEFT JOIN g USING (ExternalId) LEFT JOIN z USING (ExternalId) WHERE n > 1)
SELECT ExternalId, id_user, ExtID, decision, CASE WHEN decision = 'Keep' THEN groups END AS ExtAccessLevelIDList,
       CASE WHEN decision = 'Keep' THEN zones END AS ExtZoneIDList FROM d
