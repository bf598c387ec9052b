"""Layer plans: bronze, silver, gold and serving, built from the operators."""
