"""Models and encoders that are fitted on training data, saved, and loaded for scoring."""
