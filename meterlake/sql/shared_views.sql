WITH
-- Every row of the three typed street-taxi layouts, in the declared types.
any_yellow AS NOT MATERIALIZED (
    SELECT
        vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        passenger_count::DOUBLE AS passenger_count, trip_distance, ratecodeid::DOUBLE AS ratecodeid,
        store_and_fwd_flag, pulocationid AS pulocationid, dolocationid AS dolocationid,
        payment_type::BIGINT AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee AS airport_fee,
        district_fee, file_month, landed_at, layout,
        strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes
    FROM (
        SELECT *, 'early' AS layout FROM yellow_trips_early
        UNION ALL BY NAME SELECT *, 'current' AS layout FROM yellow_trips
        UNION ALL BY NAME SELECT *, 'resent' AS layout FROM yellow_trips_resent
    )
),
-- The same rows with their measures, and why the standard rule rejects them, if it does.
judged AS NOT MATERIALIZED (
    SELECT
        *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS secs,
        secs / 60 AS mins,
        trip_distance / nullif(mins / 60, 0) AS mph,
        fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
            + congestion_surcharge + airport_fee AS component_sum,
        pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263 AS between_places,
        CASE
            WHEN vendorid IS NULL OR pickup IS NULL OR dropoff IS NULL
                OR coalesce(isnan(passenger_count), true) OR coalesce(isnan(total_amount), true)
                THEN 'missing_value'
            WHEN passenger_count <= 0 THEN 'no_passengers'
            WHEN total_amount < 0 THEN 'negative_amount'
            WHEN dropoff <= pickup THEN 'bad_times'
        END AS reason,
        reason IS NULL AS is_clean
    FROM any_yellow
),
yellow AS NOT MATERIALIZED (FROM judged WHERE layout <> 'resent'),
clean AS NOT MATERIALIZED (FROM yellow WHERE is_clean),
current_rows AS NOT MATERIALIZED (FROM judged WHERE layout = 'current'),
current_clean AS NOT MATERIALIZED (FROM current_rows WHERE is_clean),
newest_resent AS NOT MATERIALIZED (
    FROM judged WHERE layout = 'resent'
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY ano, mes)
),
-- The current layout's months after the republished files have replaced theirs.
after_resending AS NOT MATERIALIZED (
    FROM newest_resent
    UNION ALL BY NAME FROM current_rows ANTI JOIN newest_resent USING (ano, mes)
),
-- One flag per data-quality check.
checked AS NOT MATERIALIZED (
    SELECT
        *,
        map {
            'out_of_year': pickup < '2023-01-01' OR pickup > '2023-12-31',
            'out_of_scope': pickup < '2023-01-01' OR pickup >= '2023-06-01',
            'time_travel': dropoff < pickup,
            'nonpositive_amount': total_amount <= 0,
            'bad_passengers': passenger_count <= 0 OR passenger_count > 6,
            'zero_distance_charged': trip_distance <= 0 AND total_amount > 0,
            'over_24h': mins > 1440,
            'over_100_miles': trip_distance > 100,
            'over_100_mph': mins > 0 AND mph > 100,
            'bad_location': least(pulocationid, dolocationid) < 1
                OR greatest(pulocationid, dolocationid) > 265,
            'bad_ratecode': ratecodeid < 1 OR ratecodeid > 6,
            'bad_payment': payment_type < 1 OR payment_type > 6,
            'amount_mismatch': abs(total_amount - component_sum) > 2
        } AS fails
    FROM yellow
)
