"""Read-only data quality checks that detect issues and measure their impact on the reports."""
