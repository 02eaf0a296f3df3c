"""Model fitting, persistence and scoring. Rows stay on the executors; only aggregates and parameters are collected."""
