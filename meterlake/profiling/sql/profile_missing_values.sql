UNPIVOT (
    SELECT count(*) - count(store_and_fwd_flag) AS store_and_fwd_flag,
           count(*) - count(nullif(replace(COLUMNS(* EXCLUDE (
               store_and_fwd_flag, district_fee, file_month, landed_at, layout, ano, mes
           ))::VARCHAR, '-', ''), 'nan'))
    FROM any_yellow WHERE layout <> 'resent'
) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
