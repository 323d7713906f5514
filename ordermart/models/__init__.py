"""Models trained on order data: cancellations, categories, demand, buyer segments and recommendations."""
