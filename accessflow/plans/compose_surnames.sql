WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, Name FROM persons),
x AS (SELECT ExternalId, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p)
SELECT ExternalId, nullif(substring(trim(CASE
    WHEN partner <> '' AND conv = 'P' THEN partner
    WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
    WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth
    ELSE birth END), 1, 64), '') AS LastName
FROM x
