"""K-means clustering of requests."""
