SELECT wait_id, poll_no, status, action FROM ($runner_wait_gate)
