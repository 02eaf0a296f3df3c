SELECT
    cutoff, (floor(arr_delay / 5) * 5)::BIGINT AS bin_start, count(*) AS flight_count,
    count(*) / sum(count(*)) OVER (PARTITION BY cutoff) AS share
FROM ${_flights} JOIN (VALUES (100), (300)) AS cutoffs(cutoff) ON arr_delay < cutoff
GROUP BY cutoff, bin_start
