"""KPIs and analyses. Most take a `sales.Sales`, so they run on a warehouse or on raw sources."""
