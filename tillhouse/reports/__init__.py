"""Reports over the star schema: units, turnover, cost, baskets and stock.

Sale lines have no monetary columns, so turnover and cost use each product's current values. A
report joins only the dimensions that it needs, because every inner join drops unmatched lines.
Dimensions have no broadcast hints: Spark broadcasts small ones automatically, and otherwise
uses a shuffle join and splits skewed partitions.
"""
