"""Models of payment behaviour, trained and applied with Spark ML."""
