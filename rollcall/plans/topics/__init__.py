"""Analytics on the topics that groups tag themselves with."""
