"""Training and scoring with Spark ML."""
