SELECT uz.ManagedByDBSync, uz.id_user, uz.id_zone, ue.ExtID AS User_ExtID, z.ExtZoneID AS Zone_ExtID
FROM users_zones uz JOIN users_ext ue ON uz.id_user = ue.id_user JOIN zones z ON uz.id_zone = z.id_zone
