WITH p AS (SELECT DISTINCT ExternalId, lower(DisplayName) AS name FROM persons),
u AS (SELECT name, min(ExternalId) AS ExternalId FROM p WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
a AS (SELECT lower(Dummy2) AS k, min(u.id_user) AS id_user FROM users u JOIN users_ext e ON u.id_user = e.id_user
      WHERE Dummy2 <> '' GROUP BY 1 HAVING count(*) = 1),
e AS (SELECT DISTINCT lower(Person) AS name, lower(EntitlementName) AS entitlement, lower(Operation) AS operation FROM evaluation
      WHERE lower(System) = 'dooraccess' AND lower(Type) = 'permission' AND lower(Operation) IN ('grant', 'revoke', 'unchanged')
        AND EntitlementName <> ''),
h AS (SELECT id_user, lower(ExtID) AS entitlement, bool_or(ManagedByDBSync) AS managed
      FROM users_groups JOIN groups_ext USING (id_group) GROUP BY ALL)
SELECT ExternalId, e.entitlement, operation, managed IS NOT NULL AS held,
       CASE WHEN operation = 'grant' AND managed IS NULL THEN 'Gain' WHEN operation = 'revoke' AND managed THEN 'Loss'
            WHEN operation = 'unchanged' AND managed IS NULL THEN 'Missing' ELSE 'None' END AS effect
FROM e JOIN u USING (name) JOIN a ON lower(ExternalId) = k LEFT JOIN h ON h.id_user = a.id_user AND h.entitlement = e.entitlement
