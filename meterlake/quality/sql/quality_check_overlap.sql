SELECT if(failed = [], 'none', array_to_string(failed, ',')) AS failed_checks,
       len(failed)::INTEGER AS n_failed, count(*) AS trips
FROM (SELECT list_sort([c.key FOR c IN map_entries(fails) IF c.value]) AS failed FROM checked)
GROUP BY failed
