"""Models trained on a graph, with or without human review labels."""
