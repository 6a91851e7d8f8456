WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
x AS (SELECT *, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p),
m AS (SELECT ExternalId, ExternalId AS ExtID, Name.NickName AS FirstName,
       nullif(substring(trim(CASE
         WHEN partner <> '' AND conv = 'P' THEN partner
         WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
         WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth
         ELSE birth END), 1, 64), '') AS LastName,
       'IAM-SYNC' AS Dummy1, ExternalId AS Dummy2, Contact.Business.Phone.Fixed AS PhoneNumber, ExternalId AS Title FROM x),
d AS (SELECT lower(ExtID) AS k FROM m WHERE ExtID IS NOT NULL AND ExtID <> '' GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT ExternalId, list_sort(list_filter([
        CASE WHEN length(ExtID) > 32 THEN 'ExtID:length' END,
        CASE WHEN ExtID IS NULL THEN 'ExtID:null' END,
        CASE WHEN length(FirstName) > 40 THEN 'FirstName:length' END,
        CASE WHEN length(LastName) > 50 THEN 'LastName:length' END,
        CASE WHEN length(Dummy1) > 40 THEN 'Dummy1:length' END,
        CASE WHEN length(Dummy2) > 40 THEN 'Dummy2:length' END,
        CASE WHEN length(PhoneNumber) > 50 THEN 'PhoneNumber:length' END,
        CASE WHEN length(Title) > 10 THEN 'Title:length' END,
        CASE WHEN lower(ExtID) IN (SELECT k FROM d) THEN 'ExtID:duplicate' END], lambda x: x IS NOT NULL)) AS violations
      FROM m)
SELECT ExternalId, len(violations) = 0 AS valid, violations FROM v
