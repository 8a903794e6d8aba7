"""Table operators shared by the reports: ranking, cleaning and imputation."""
