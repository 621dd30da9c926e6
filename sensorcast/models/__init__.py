"""Training, scoring and registering forecast models (one regressor per horizon)."""
