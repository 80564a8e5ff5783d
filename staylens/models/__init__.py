"""Predictive models built on the event data. Each is trained on historical events and applied to later ones."""
