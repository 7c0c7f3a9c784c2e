"""Models trained on the operator's historical data to improve on its fixed rates and heuristics."""
