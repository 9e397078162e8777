"""Scoring, clustering and rule-mining models trained on transaction data."""
