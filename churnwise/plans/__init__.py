"""End-to-end jobs: churn reports and features, preparation, training, scoring."""
