"""Models trained on bars and trades: volume forecasting, symbol tiering and anomaly scoring."""
