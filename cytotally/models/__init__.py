"""Statistical models fitted from Spark aggregations over the full dataset."""
