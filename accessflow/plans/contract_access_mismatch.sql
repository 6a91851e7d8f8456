WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, list_filter(coalesce(Contracts, []), lambda c: c IS NOT NULL) AS cs FROM persons),
q AS (SELECT ExternalId, list_max(list_transform(cs, lambda c: c.EndDate)) AS last_end,
        len(list_filter(cs, lambda c: (c.StartDate IS NULL OR c.StartDate <= TIMESTAMP '2025-01-15 12:00:00')
          AND (c.EndDate IS NULL OR CAST(c.EndDate AS DATE) >= DATE '2025-01-15'))) > 0 AS running FROM p),
a AS (SELECT u.id_user, ExtID, Dummy2, coalesce((dtActivation IS NULL OR dtActivation <= TIMESTAMP '2025-01-15 12:00:00')
        AND (dtExpiration = TIMESTAMP '2000-01-01' OR dtExpiration >= TIMESTAMP '2025-01-15 12:00:00'), false) AS enabled
      FROM users u JOIN users_ext e ON u.id_user = e.id_user WHERE Dummy2 <> '')
SELECT ExternalId, id_user, ExtID, CASE WHEN enabled THEN 'AccessWithoutContract' ELSE 'ContractWithoutAccess' END AS finding, last_end,
       (SELECT count(*) FROM users_groups g WHERE g.id_user = a.id_user) AS group_count,
       (SELECT count(*) FROM users_zones z WHERE z.id_user = a.id_user) AS zone_count
FROM q JOIN a ON lower(ExternalId) = lower(Dummy2) WHERE enabled <> running
