"""Machine learning models for ratings, losses, revenue and customer segmentation."""
