SELECT g.id_group, g.name, count(ug.id_user) AS members,
       count(ug.id_user) FILTER (WHERE ug.ManagedByDBSync) AS managed,
       count(ug.id_user) FILTER (WHERE NOT ug.ManagedByDBSync) AS unmanaged
FROM access_groups g LEFT JOIN users_groups ug ON g.id_group = ug.id_group
GROUP BY g.id_group, g.name
