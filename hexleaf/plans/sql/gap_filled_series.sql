-- uses: daily_ndvi_series
WITH days AS (
    SELECT cell_idx, DATE '2025-01-01' + unnest(range(0, 730, 10))::int AS grid_day
    FROM (SELECT DISTINCT cell_idx FROM daily_ndvi_series)
), flanked AS (
    SELECT d.cell_idx, grid_day, a.ndvi AS earlier, b.ndvi AS later, grid_day - a.observed_on AS elapsed,
           (b.observed_on - a.observed_on)::int AS span_days
    FROM days d
    ASOF JOIN daily_ndvi_series a ON d.cell_idx = a.cell_idx AND grid_day >= a.observed_on
    ASOF JOIN daily_ndvi_series b ON d.cell_idx = b.cell_idx AND grid_day <= b.observed_on
)
SELECT cell_idx, grid_day,
       if(span_days <= 60, earlier + (later - earlier) * elapsed / greatest(span_days, 1), NULL) AS ndvi, span_days,
       CASE WHEN span_days = 0 THEN 'observed' WHEN span_days <= 60 THEN 'interpolated' ELSE 'gap' END AS fill_kind
FROM flanked
