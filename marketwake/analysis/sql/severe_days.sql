-- uses: build_conflict_daily
SELECT * FROM build_conflict_daily WHERE max_severity >= 3
