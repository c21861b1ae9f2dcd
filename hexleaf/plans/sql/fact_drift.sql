-- uses: fact_incremental, fact_measurement
SELECT scene_id, cell_idx, tile, observed_on,
       if(EXISTS (FROM fact_incremental i WHERE i.scene_id = d.scene_id AND i.cell_idx = d.cell_idx),
          'stale', 'missing') AS drift
FROM (FROM fact_measurement EXCEPT FROM fact_incremental) d
UNION ALL
SELECT scene_id, cell_idx, tile, observed_on, 'obsolete'
FROM fact_incremental ANTI JOIN fact_measurement USING (scene_id, cell_idx)
