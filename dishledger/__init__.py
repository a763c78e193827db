"""A food-delivery settlement warehouse on Spark that computes and explains restaurant and courier payouts."""

__version__ = "0.1.0"
