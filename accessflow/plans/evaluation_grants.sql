SELECT Person, System, Operation, Type, EntitlementName
FROM evaluation
WHERE lower(System) = 'dooraccess' AND lower(Operation) = 'grant'
  AND lower(Type) = 'account' AND lower(EntitlementName) = 'account'
