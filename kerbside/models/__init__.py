"""Models trained on trip data: prediction, forecasting, rate estimation, clustering and anomaly detection."""
