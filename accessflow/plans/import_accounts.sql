SELECT u.id_user, e.ExtID AS AccountReference, e.ExtID AS UserName,
       coalesce(nullif(trim(coalesce(u.FirstName, '') || ' ' || coalesce(u.LastName, '')), ''), e.ExtID) AS DisplayName,
       coalesce((u.dtActivation IS NULL OR u.dtActivation <= TIMESTAMP '2025-01-15 12:00:00')
         AND (coalesce(u.dtExpiration = TIMESTAMP '2000-01-01 00:00:00', false)
              OR (u.dtExpiration IS NOT NULL AND u.dtExpiration >= TIMESTAMP '2025-01-15 12:00:00')), false) AS Enabled,
       u.FirstName, u.LastName, u.Title, u.Dummy2, u.dtActivation,
       CASE WHEN u.dtExpiration = TIMESTAMP '2000-01-01 00:00:00' THEN NULL ELSE u.dtExpiration END AS dtExpiration
FROM users u JOIN users_ext e ON u.id_user = e.id_user
