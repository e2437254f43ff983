SELECT * FROM metric_samples WHERE group_name IN ('hub-amber', 'hub-birch')
