"""Enrich referrals, validate them against business rules and report the results."""
