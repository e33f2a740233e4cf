"""Statistical models trained on the fact table."""
