SELECT id_user, MobileAppType, MobileAppType - 1 AS staging_MobileAppType, coalesce(MobileAppType - 1 >= 0, false) AS valid
FROM users
