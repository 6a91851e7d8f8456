SELECT z.id_zone, z.Name AS name, count(uz.id_user) AS members,
       count(uz.id_user) FILTER (WHERE uz.ManagedByDBSync) AS managed,
       count(uz.id_user) FILTER (WHERE NOT uz.ManagedByDBSync) AS unmanaged
FROM zones z LEFT JOIN users_zones uz ON z.id_zone = uz.id_zone
GROUP BY z.id_zone, z.Name
