"""Models built on logs and orders: scoring, segmentation, recommendations, forecasting and anomaly detection."""
