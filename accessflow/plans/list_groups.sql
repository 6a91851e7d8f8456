SELECT g.id_group, e.ExtID, substring('Group - ' || coalesce(g.name, ''), 1, 100) AS DisplayName
FROM access_groups g JOIN groups_ext e ON g.id_group = e.id_group
