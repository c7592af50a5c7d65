-- with: vehicle_latest_specs
SELECT VClass, count(*) AS vehicles, avg(combE) AS avg_combE, avg(range) AS avg_range, max(range) AS max_range,
       avg(comb08) AS avg_comb08
FROM vehicle_latest_specs WHERE atvType = 'EV' GROUP BY VClass
