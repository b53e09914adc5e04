"""Fitted ratings and trained models that complement the predictor's fixed formulas."""
