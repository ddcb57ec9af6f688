"""Models for price prediction, price ranges, forecasting, segmentation and anomaly scoring."""
