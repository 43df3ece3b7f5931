"""Models trained on the stored hires. Both are fitted by aggregating and joining counts, without sampling."""
