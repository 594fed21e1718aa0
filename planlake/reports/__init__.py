"""Business reports on revenue, the subscription lifecycle and subscribers."""
