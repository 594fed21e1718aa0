"""Current state, history and change feed for subscriptions."""
