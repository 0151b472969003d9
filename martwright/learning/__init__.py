"""ML on warehouse data: cancellation prediction, segmentation, forecasting, anomaly detection."""
