WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
g AS (SELECT DISTINCT lower(Person) AS n FROM evaluation
      WHERE lower(System) = 'dooraccess' AND lower(Operation) = 'grant'
        AND lower(Type) = 'account' AND lower(EntitlementName) = 'account' AND Person IS NOT NULL),
k AS (SELECT DISTINCT lower(Dummy2) AS k FROM a WHERE Dummy2 <> '')
SELECT p.ExternalId AS PersonExternalId, p.DisplayName AS PersonDisplayName,
       coalesce(lower(p.DisplayName) IN (SELECT n FROM g), false) AS PersonInEvaluation,
       'ExternalId' AS PersonCorrelationField, p.ExternalId AS PersonCorrelationValue,
       p.Source.DisplayName AS PersonSourceDisplayName,
       p.PrimaryContract.ExternalId AS ContractExternalId, p.PrimaryContract.StartDate AS ContractStartDate,
       p.PrimaryContract.EndDate AS ContractEndDate,
       p.PrimaryContract.Department.DisplayName AS ContractDepartmentDisplayName,
       p.PrimaryContract.Department.ExternalId AS ContractDepartmentExternalId,
       p.PrimaryContract.Title.Name AS ContractTitleName, p.PrimaryContract.Title.ExternalId AS ContractTitleExternalId,
       p.PrimaryContract.Title.Code AS ContractTitleCode
FROM p
WHERE p.PrimaryContract IS NOT NULL
  AND (p.ExternalId = '' OR lower(p.ExternalId) NOT IN (SELECT k FROM k))
