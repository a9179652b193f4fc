"""The star schema: one fact table and five dimensions."""
