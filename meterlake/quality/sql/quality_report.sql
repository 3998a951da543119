SELECT check_name, (SELECT count(*) FROM checked WHERE fails[check_name]) AS n_violations
FROM unnest([
    'out_of_year', 'out_of_scope', 'time_travel', 'nonpositive_amount', 'bad_passengers',
    'zero_distance_charged', 'over_24h', 'over_100_miles', 'over_100_mph', 'bad_location',
    'bad_ratecode', 'bad_payment', 'amount_mismatch'
]) AS all_checks (check_name)
