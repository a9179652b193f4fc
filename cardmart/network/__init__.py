"""Graph analytics on customers, cards and merchants."""
