"""Models trained on the stored events. Each is saved after fitting and loaded for scoring."""
