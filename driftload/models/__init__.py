"""Machine learning jobs for pay prediction, score imputation and schema matching."""
