"""Models fitted to the cohort: risks, expected rates, imputation and record linkage."""
