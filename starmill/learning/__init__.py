"""ML models trained on sales data: segments, churn, late delivery, revenue and recommendations."""
