"""Models trained on the logs to identify scratch tables and detect anomalous runs."""
