"""Reports and batch jobs built from the operators. Inputs and targets are passed as arguments."""
