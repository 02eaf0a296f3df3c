-- The weather with null for NaN.
SELECT * REPLACE (if(isnan(wspd), NULL, wspd) AS wspd, if(isnan(visibility), NULL, visibility) AS visibility)
FROM weather
