-- uses: protocol_series
-- Distinct scanner and demographic details.
SELECT DISTINCT study, subject, day, weekday, timeofday, XNAT_sessionID, software, weight, age, manufacturer,
    manufacturerModel, device, fieldStrength
FROM protocol_series
