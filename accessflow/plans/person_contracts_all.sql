WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, DisplayName, Contracts FROM persons),
x AS (SELECT ExternalId, DisplayName, unnest(Contracts) AS c FROM p)
SELECT ExternalId AS PersonExternalId, DisplayName AS PersonDisplayName,
       c.ExternalId AS ContractExternalId, c.StartDate AS ContractStartDate, c.EndDate AS ContractEndDate,
       c.Department.DisplayName AS ContractDepartmentDisplayName, c.Department.ExternalId AS ContractDepartmentExternalId,
       c.Title.Name AS ContractTitleName, c.Title.ExternalId AS ContractTitleExternalId, c.Title.Code AS ContractTitleCode
FROM x
