"""Models trained on the holdings history and landed files."""
