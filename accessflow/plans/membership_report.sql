SELECT ug.ManagedByDBSync, ug.id_user, u.name AS user_name, u.FirstName, u.LastName, u.Dummy2,
       ug.id_group, g.name AS group_name, g.type, g.status, g.Description
FROM users_groups ug JOIN users u ON ug.id_user = u.id_user JOIN access_groups g ON ug.id_group = g.id_group
