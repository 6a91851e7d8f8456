SELECT CAST(pending AS VARCHAR) AS pending, strftime(ProcessedDateTime, '%m/%d/%Y %H:%M:%S') AS ProcessedDateTime,
  CAST(ErrorCode AS VARCHAR) AS ErrorCode, ErrorMessage, CAST(Action AS VARCHAR) AS Action, ExtID,
  strftime(dtActivation, '%m/%d/%Y %H:%M:%S') AS dtActivation, strftime(dtExpiration, '%m/%d/%Y %H:%M:%S') AS dtExpiration,
  FirstName, LastName, Dummy1, Dummy2, Dummy3, Dummy4, Dummy5, PhoneNumber, ExtZoneIDList, ExtDoorIDList,
  ExtAccessLevelIDList, Title,
  CASE WHEN office THEN '1' WHEN NOT office THEN '0' END AS office,
  CASE WHEN Privacy THEN '1' WHEN NOT Privacy THEN '0' END AS Privacy,
  CASE WHEN AuditOpenings THEN '1' WHEN NOT AuditOpenings THEN '0' END AS AuditOpenings,
  CASE WHEN ExtendedOpeningTime THEN '1' WHEN NOT ExtendedOpeningTime THEN '0' END AS ExtendedOpeningTime,
  CASE WHEN AntipassbackEnabled THEN '1' WHEN NOT AntipassbackEnabled THEN '0' END AS AntipassbackEnabled,
  CAST(MobileAppType AS VARCHAR) AS MobileAppType,
  CASE WHEN UseLockCalendar THEN '1' WHEN NOT UseLockCalendar THEN '0' END AS UseLockCalendar,
  CAST(CalendarID AS VARCHAR) AS CalendarID, AutoKeyEdit_ROMCode, CAST(STKE_Period AS VARCHAR) AS STKE_Period,
  CAST(STKE_UnitOfPeriod AS VARCHAR) AS STKE_UnitOfPeriod, PIN_Code, WiegandCode,
  CASE WHEN NewKeyIsCancellableThroughBL THEN '1' WHEN NOT NewKeyIsCancellableThroughBL THEN '0' END AS NewKeyIsCancellableThroughBL,
  PictureFileName, AuthorizationCodeList, ExtLimitedOccupancyGroupID
FROM staging
