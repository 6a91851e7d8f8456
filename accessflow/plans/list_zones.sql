SELECT id_zone, ExtZoneID, substring('Zone - ' || coalesce(Name, ''), 1, 100) AS DisplayName FROM zones
