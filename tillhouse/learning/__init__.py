"""Models trained on the star schema. Rows stay distributed; only model parameters are collected."""
