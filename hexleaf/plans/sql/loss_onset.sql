-- uses: daily_ndvi_series, vegetation_change
WITH anomalies AS (
    SELECT cell_idx, p.observed_on, p.ndvi - median(b.ndvi) AS anomaly, round(anomaly, 9) <= -0.1 AS is_low
    FROM daily_ndvi_series p JOIN daily_ndvi_series b USING (cell_idx)
    WHERE year(p.observed_on) = 2026 AND year(b.observed_on) = 2025 AND abs(p.observed_on - 365 - b.observed_on) <= 15
    GROUP BY cell_idx, p.observed_on, p.ndvi
), runs AS (
    FROM anomalies WINDOW days AS (PARTITION BY cell_idx ORDER BY observed_on)
    QUALIFY is_low AND lead(is_low) OVER days AND lead(is_low, 2) OVER days
), onsets AS (SELECT cell_idx, min(observed_on) AS onset_on FROM runs GROUP BY ALL)
SELECT cell_idx, label, count(anomaly) AS n_compared, count(*) FILTER (is_low) AS n_low, onset_on,
       median(anomaly) FILTER (observed_on >= onset_on) AS median_anomaly
FROM vegetation_change LEFT JOIN anomalies USING (cell_idx) LEFT JOIN onsets USING (cell_idx)
WHERE label != 'stable' GROUP BY ALL
