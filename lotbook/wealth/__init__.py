"""Outputs for customers and analysts: the wealth page, its export, and portfolio reports."""
