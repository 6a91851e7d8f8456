WITH a AS (SELECT u.id_user, e.ExtID, u.LastName FROM users u JOIN users_ext e ON u.id_user = e.id_user)
SELECT row_number() OVER (ORDER BY lower(LastName) ASC NULLS FIRST, id_user ASC, ExtID ASC NULLS FIRST) AS position,
       id_user, ExtID, LastName
FROM a
