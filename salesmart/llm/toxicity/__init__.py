"""Weakly supervised toxicity detection: noisy labelling functions (voters), a label model and a linear classifier."""
