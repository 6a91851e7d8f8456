SELECT u.id_user, e.ExtID, u.name, u.Title, u.FirstName, u.LastName, u.Dummy2,
       u.dtActivation, u.dtExpiration, u.MobileAppType
FROM users u JOIN users_ext e ON u.id_user = e.id_user
