WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, DisplayName FROM persons),
g AS (SELECT DISTINCT lower(Person) AS n FROM evaluation
      WHERE lower(System) = 'dooraccess' AND lower(Operation) = 'grant'
        AND lower(Type) = 'account' AND lower(EntitlementName) = 'account' AND Person IS NOT NULL)
SELECT ExternalId, DisplayName FROM p WHERE lower(DisplayName) IN (SELECT n FROM g)
