SELECT ano, mes, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
       coalesce(fails['bad_location'], false) AS bad_location,
       coalesce(fails['bad_ratecode'], false) AS bad_ratecode,
       coalesce(fails['bad_payment'], false) AS bad_payment,
       coalesce(fails['over_100_miles'], false) AS over_100_miles,
       coalesce(fails['over_100_mph'], false) AS over_100_mph,
       coalesce(fails['amount_mismatch'], false) AS amount_mismatch
FROM checked
WHERE is_clean AND (
    bad_location OR bad_ratecode OR bad_payment OR over_100_miles OR over_100_mph OR amount_mismatch
)
