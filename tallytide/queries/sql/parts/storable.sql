-- Whether the rollup table accepts a row.
coalesce(length(group_name) <= 200 AND cnt BETWEEN -2147483648 AND 2147483647, false)
