"""Screen card payments against a watch list of (card number, address) pairs using Spark."""

__version__ = "0.1.0"
