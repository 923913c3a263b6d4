-- The non-null monitored values of the feature table: a number as value, text as category.
-- uses: build_master_features, feature_numbers, monitored_columns
SELECT msno, column_name, value, NULL AS category FROM feature_numbers SEMI JOIN monitored_columns USING (column_name)
UNION ALL
SELECT msno, 'gender', NULL, gender FROM build_master_features WHERE gender IS NOT NULL
