"""Models trained on the logs to predict unhelpful answers, forecast agent hours and detect anomalous callers."""
