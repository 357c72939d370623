"""Reports, refreshes, checks and analytics built from the operators."""
