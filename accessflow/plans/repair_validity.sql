SELECT ExtID, dtActivation, dtExpiration, CAST(CAST(dtExpiration AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS repaired_dtActivation
FROM staging WHERE dtExpiration IS NOT NULL AND CAST(dtExpiration AS DATE) <= CAST(dtActivation AS DATE)
