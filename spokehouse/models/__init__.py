"""Machine learning models trained on posts, sensor readings and orders."""
