"""Models trained on staged lines: late payment, forecasting, fee head imputation, segmentation and anomaly detection."""
