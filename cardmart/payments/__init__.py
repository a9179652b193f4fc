"""Payment sequence analysis: refunds, retries, subscriptions and fraud indicators."""
