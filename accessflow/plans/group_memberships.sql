SELECT ug.ManagedByDBSync, ug.id_user, ug.id_group, ue.ExtID AS User_ExtID, ge.ExtID AS Group_ExtID
FROM users_groups ug JOIN users_ext ue ON ug.id_user = ue.id_user JOIN groups_ext ge ON ug.id_group = ge.id_group
