"""Column expressions and shared constants for text, labels, prompts, replies, dates and URLs."""
