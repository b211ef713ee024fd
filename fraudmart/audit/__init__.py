"""Data quality checks on feeds, histories and the fact table, for issues the fraud rules miss."""
