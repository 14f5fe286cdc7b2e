"""folhaflow: meal-allowance (VA) payroll reports to clean tables and per-contract archives, on Spark."""
