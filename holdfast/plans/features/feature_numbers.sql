-- The non-null numbers of the feature table, one per row.
-- uses: build_master_features
UNPIVOT (
    SELECT msno, COLUMNS(* EXCLUDE (
        msno, gender, registration_init_time, last_transaction_date, last_membership_expire_date
    ))::DOUBLE
    FROM build_master_features
) ON COLUMNS(* EXCLUDE (msno)) INTO NAME column_name VALUE value
