"""Multi-step jobs that build and maintain the warehouse tables."""
