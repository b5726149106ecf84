SELECT * REPLACE (CAST(vehicle_reference AS VARCHAR) AS vehicle_reference, CAST(casualty_reference AS VARCHAR) AS casualty_reference) FROM casualties
