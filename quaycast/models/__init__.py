"""Delay models: boosted mean model, pinball-loss quantile models, intervals, persistence."""
