WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
g AS (SELECT DISTINCT lower(Person) AS n FROM evaluation
      WHERE lower(System) = 'dooraccess' AND lower(Operation) = 'grant'
        AND lower(Type) = 'account' AND lower(EntitlementName) = 'account' AND Person IS NOT NULL),
m AS (SELECT p.ExternalId, count(*) AS n FROM p JOIN a
      ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
      GROUP BY p.ExternalId HAVING count(*) = 1)
SELECT p.ExternalId AS PersonExternalId, p.DisplayName AS PersonDisplayName,
       coalesce(lower(p.DisplayName) IN (SELECT n FROM g), false) AS PersonInEvaluation,
       'ExternalId' AS PersonCorrelationField, p.ExternalId AS PersonCorrelationValue,
       p.Source.DisplayName AS PersonSourceDisplayName, CAST(NULL AS VARCHAR) AS AccountCorrelationWarning,
       p.PrimaryContract.ExternalId AS ContractExternalId, p.PrimaryContract.StartDate AS ContractStartDate,
       p.PrimaryContract.EndDate AS ContractEndDate,
       p.PrimaryContract.Department.DisplayName AS ContractDepartmentDisplayName,
       p.PrimaryContract.Department.ExternalId AS ContractDepartmentExternalId,
       p.PrimaryContract.Title.Name AS ContractTitleName, p.PrimaryContract.Title.ExternalId AS ContractTitleExternalId,
       p.PrimaryContract.Title.Code AS ContractTitleCode,
       a.ExtID AS AccountExtID, a.name AS Accountname, a.FirstName AS AccountFirstName, a.LastName AS AccountLastName,
       a.dtActivation AS AccountdtActivation, a.dtExpiration AS AccountdtExpiration
FROM p JOIN m ON p.ExternalId = m.ExternalId
JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> ''
WHERE p.PrimaryContract IS NOT NULL
