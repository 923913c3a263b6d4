-- uses: build_master_features
SELECT * FROM build_master_features ORDER BY msno LIMIT 25
