"""Statistical estimators and predictive models, fitted on Spark."""
