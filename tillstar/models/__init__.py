"""Models fitted to sales data: prices, demand, segments, assortments and gaps."""
