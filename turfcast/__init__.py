"""Point-in-time features, walk-forward backtests and forecast evaluation for racing data on Spark."""
