WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
x AS (SELECT *, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p)
SELECT ExternalId, CAST(3 AS INTEGER) AS Action, false AS AntipassbackEnabled, true AS AuditOpenings,
       'IAM-SYNC' AS Dummy1, ExternalId AS Dummy2, CAST(NULL AS VARCHAR) AS Dummy3, CAST(NULL AS VARCHAR) AS Dummy4,
       CAST(NULL AS VARCHAR) AS Dummy5, CAST(NULL AS VARCHAR) AS ExtID, Name.NickName AS FirstName,
       nullif(substring(trim(CASE
         WHEN partner <> '' AND conv = 'P' THEN partner
         WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
         WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth
         ELSE birth END), 1, 64), '') AS LastName,
       CAST(2 AS INTEGER) AS MobileAppType, Contact.Business.Phone.Fixed AS PhoneNumber, ExternalId AS Title,
       TIMESTAMP '2099-12-01 00:00:00' AS dtActivation, CAST(NULL AS TIMESTAMP) AS dtExpiration, false AS office
FROM x
