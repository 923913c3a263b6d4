-- uses: behaviour_by_snapshot
SELECT
    msno,
    CASE
        WHEN min(COLUMNS(* EXCLUDE (msno))) OVER () = max(COLUMNS(* EXCLUDE (msno))) OVER () THEN 0
        ELSE (COLUMNS(* EXCLUDE (msno)) - avg(COLUMNS(* EXCLUDE (msno))) OVER ())
            / stddev_pop(COLUMNS(* EXCLUDE (msno))) OVER ()
    END
FROM (SELECT * EXCLUDE (snapshot_date) FROM behaviour_by_snapshot WHERE snapshot_date = DATE '2017-02-28')
