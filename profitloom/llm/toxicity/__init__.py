"""Toxicity scores from class-conditional Kneser-Ney language models."""
