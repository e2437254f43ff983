SELECT * FROM metric_samples WHERE group_name = 'hub-amber' AND metric = 'mem_mb'
