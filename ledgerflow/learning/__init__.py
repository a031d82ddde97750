"""Models trained on transactions: categorization, forecasting, segmentation and memo patterns."""
