"""Column-expression functions: tiers, labels, explanations and text parsing."""
