"""Models trained on the order log. Each holds out the log's last day for testing and trains on the preceding days."""
