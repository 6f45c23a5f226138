WITH pairs AS (SELECT suite, run_id, previous_run_id FROM ($_paired_runs)),
     compared AS ($_compared_labels)
$_judged_labels
