WITH a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
k AS (SELECT DISTINCT lower(ExternalId) AS k FROM persons WHERE ExternalId <> '')
SELECT a.id_user, a.ExtID AS AccountExtID, a.name AS Accountname, a.FirstName AS AccountFirstName,
       a.LastName AS AccountLastName, a.dtActivation AS AccountdtActivation, a.dtExpiration AS AccountdtExpiration
FROM a
WHERE a.Dummy2 IS NULL OR a.Dummy2 = '' OR lower(a.Dummy2) NOT IN (SELECT k FROM k)
