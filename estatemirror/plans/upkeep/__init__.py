"""Table maintenance jobs that run between syncs: deletes, formulas and missing values."""
