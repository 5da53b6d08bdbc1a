"""Models trained on the sales data. Predictive models are evaluated against a simple baseline."""
