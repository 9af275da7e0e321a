"""Models trained on the logs: bot detection, segmentation, outlier detection, forecasting and recommendations."""
