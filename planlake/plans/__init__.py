"""Load plans: batch jobs that load records from the producer into the gold tables."""
