"""The named tables, reports and checks built from the operators."""
