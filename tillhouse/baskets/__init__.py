"""Market basket analysis. All counts are exact and include baskets of every size."""
