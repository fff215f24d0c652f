SELECT dataset, path, record_no, record FROM population_records WHERE bad
UNION ALL
SELECT dataset, path, record_no, record FROM phase_records WHERE bad
