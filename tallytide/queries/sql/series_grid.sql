SELECT * FROM $half_past_grid
