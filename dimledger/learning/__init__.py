"""Models trained on a dimension's history."""
