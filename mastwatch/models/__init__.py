"""Models trained on telemetry. Predictive models are evaluated on held-out dates."""
